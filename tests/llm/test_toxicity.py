"""Tests that the label model recovers labeling function accuracies and trains a classifier that detects toxic text."""

import numpy as np
import pyarrow as pa
import pytest

from aerolake.llm.label_model import fit_label_model
from aerolake.llm.toxicity import train_toxicity_model
from aerolake.llm.voters import LEXICONS, PATTERNS, LabelingFunctionSet
from aerolake.llm.words import tokenize_normalized
from tests.llm.support import EDGE_CASE_TEXTS, SYLLABLES, TextGenerator, documents
from tests.support.rows import make_df_from_tuples

EXAMPLE_SCHEMA = "text string, label int"
LISTED_INSULTS = ["idiot", "pathetic", "scum", "loser", "worthless", "trash"]
# Synthetic insults that do not appear in any lexicon.
UNLISTED_INSULTS = [
    f"grobl{suffix}" for suffix in ("ix", "ax", "um", "ette", "on", "ins")
]


def make_labelled_examples(generator, count, insults):
    for n in range(count):
        words = generator.words(
            generator.randrange(60, 300), generator.choice(list(SYLLABLES))
        )
        is_toxic = n % 6 == 0
        for _ in range(is_toxic * (3 + len(words) // 60)):
            words.insert(generator.randrange(len(words)), generator.choice(insults))
        yield " ".join(words), int(is_toxic)


def count_misclassified(spark, model, rows):
    scored_rows = (
        documents(spark, ((label, text) for text, label in rows))
        .select("doc_id", model.score("text"))
        .collect()
    )
    assert all(0 <= score <= 1 for _, score in scored_rows)
    return sum(label not in (None, score >= 0.5) for label, score in scored_rows)


def test_label_model_recovers_accuracies_and_dependency_without_labels(spark):
    rng, num_rows = np.random.default_rng(0), 40_000
    true_labels = rng.random(num_rows) < 0.25
    vote_rates = np.where(
        true_labels[:, None],
        [0.7, 0.6, 0.8, 0.5, 0.6, 0.1],
        [0.02, 0.05, 0.03, 0.01, 0.08, 0.1],
    )
    label_matrix = rng.random(vote_rates.shape) < vote_rates
    label_matrix = np.column_stack(
        [label_matrix, label_matrix[:, 4] & (rng.random(num_rows) < 0.95)]
    )
    vote_masks = label_matrix @ (1 << np.arange(7))
    votes_df = make_df_from_tuples(
        spark, ((mask, None) for mask in vote_masks.tolist()), "votes bigint, label int"
    )
    model = fit_label_model(votes_df, voters=7)
    assert model.accuracies() == pytest.approx(
        [true_labels[votes].mean() for votes in label_matrix.T], abs=0.03
    )
    assert model.parents[6] == 4 and model.correlations()[4, 6] > 0.9 > 0.1 > abs(
        model.correlations()[0, 1]
    )
    p_single, p_correlated, p_independent = model.posterior(
        np.array([0b0010000, 0b1010000, 0b1010101])
    )
    assert p_correlated == pytest.approx(p_single, abs=0.05) and p_independent > 0.9


# The abusive language below is synthetic test data.
@pytest.mark.parametrize(
    ("text", "voters"),
    [
        ("You are an IDIOT.", ["insults (trace)", "name calling"]),
        ("scum, utter scumbags", ["dehumanising (trace)", "dehumanising (marked)"]),
        ("oh shut up, sh*t", ["dismissal", "masked profanity"]),
        ("a classic idiom from Scunthorpe", []),
        ("take out the trash " + "and so on " * 300, []),
    ],
    ids=["name calling", "stems", "patterns", "lookalikes", "a stray word"],
)
def test_expected_labeling_functions_fire(text, voters):
    labeling_functions = LabelingFunctionSet(LEXICONS, PATTERNS)
    texts = pa.array([text])
    assert (
        np.array(labeling_functions.names())[
            labeling_functions.vote(texts, tokenize_normalized(texts))[0]
        ].tolist()
        == voters
    )


def test_trains_classifier_from_lexicons_without_labels(spark):
    unlabelled_df = make_df_from_tuples(
        spark,
        [
            (text, None)
            for text, _ in make_labelled_examples(
                TextGenerator(13), 400, LISTED_INSULTS
            )
        ],
        EXAMPLE_SCHEMA,
    )
    assert (
        count_misclassified(
            spark,
            train_toxicity_model(unlabelled_df),
            make_labelled_examples(TextGenerator(14), 300, LISTED_INSULTS),
        )
        <= 6
    )


def test_mines_unlisted_insults_from_partially_labelled_data(spark):
    rows = [
        *make_labelled_examples(TextGenerator(15), 240, LISTED_INSULTS),
        *make_labelled_examples(TextGenerator(16), 240, UNLISTED_INSULTS[:4]),
    ]
    edge_cases = [(text, None) for text in EDGE_CASE_TEXTS]
    partially_labelled = [
        (text, label if n % 5 < 2 else None) for n, (text, label) in enumerate(rows)
    ]
    model = train_toxicity_model(
        make_df_from_tuples(
            spark,
            [*partially_labelled, *partially_labelled[:30], *edge_cases, (None, 1)],
            EXAMPLE_SCHEMA,
        )
    )
    assert model.panel.lexicons["mined"].split()[0] == "grobl*"
    held_out = [
        *make_labelled_examples(TextGenerator(17), 150, LISTED_INSULTS),
        *make_labelled_examples(TextGenerator(18), 150, UNLISTED_INSULTS[4:]),
    ]
    assert count_misclassified(spark, model, held_out + edge_cases) <= 3
    report = {entry["voter"]: entry for entry in model.report()}
    assert report["mined (marked)"]["accuracy"] > 0.95
    trace_index, marked_index = (
        list(report).index(f"mined ({level})") for level in ("trace", "marked")
    )
    assert model.label_model.correlations()[trace_index, marked_index] > 0.3
    assert report["insults (marked)"]["depends_on"] == "insults (trace)"
