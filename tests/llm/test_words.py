"""Tests that the text UDF wrappers disable vectored Parquet reads by default to avoid large off-heap buffers."""

import pyarrow.compute as pc
import pytest

from aerolake.llm.words import map_texts, per_text
from tests.llm.support import documents

VECTORED_READS = "parquet.hadoop.vectored.io.enabled"

UDF_WRAPPERS = {
    "per_text": lambda docs_df: docs_df.select(per_text(pc.utf8_length, "int", "text")),
    "map_texts": lambda docs_df: map_texts(docs_df.select("text"), iter, "text string"),
}


@pytest.mark.parametrize("bridge", UDF_WRAPPERS)
@pytest.mark.parametrize(
    ("chosen", "expected"),
    [
        (None, "false"),
        (VECTORED_READS, "true"),
        (f"spark.hadoop.{VECTORED_READS}", None),
    ],
)
def test_disables_vectored_reads_unless_explicitly_configured(
    spark, configure, bridge, chosen, expected
):
    configure(VECTORED_READS, "true")
    spark.conf.unset(VECTORED_READS)
    if chosen:
        configure(chosen, "true")
    UDF_WRAPPERS[bridge](documents(spark, [(1, "one two")]))
    assert spark.conf.get(VECTORED_READS, None) == expected
