"""Noisy labeling functions for the toxicity model: lexicons, regex patterns and terms mined from labeled texts."""

import heapq
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, length, size

from aerolake.llm.arrays import unique_per_segment, flags, counts_to_segment_ids
from aerolake.llm.words import TokenizedTexts, map_texts, tokenize_normalized

# Abusive terms by category and language. A trailing * makes an entry a prefix match.
LEXICONS = {
    "insults": "idiot* moron* imbecil* cretin* stupid* dumb dumbass fool fools jerk jerks loser losers clown clowns",
    "contempt": "pathetic worthless disgusting despicable repulsive vile useless",
    "dehumanising": "scum scumbag* trash garbage filth vermin parasite parasites subhuman*",
    "profanity": "fuck* motherfuck* shit shitty bullshit asshole* bastard* bitch* dickhead* wanker*",
    "German": "arschloch* dummkopf* vollidiot* trottel* abschaum scheiß* mistkerl* drecksack*",
    "French": "connard* connasse* salaud* salope* abruti* crétin* imbécile* ordure* merde",
    "Spanish": "idiota* imbécil* estúpid* gilipollas pendej* cabrón cabrones escoria mierda",
}

# Regular expressions (RE2 syntax) for abusive phrases and writing styles.
PATTERNS = {
    "name calling": r"(?i)\byou(?:'re| are)? (?:an? |such an? |so )?(?:idiot|moron|loser|stupid|pathetic|worthless)",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:i(?:'ll| will) (?:kill|hurt|beat|destroy) you|kill yourself|hope you die)\b",
    "masked profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|[1!]d[1!i][0o]t)",
    "shouting": r"(?:[A-Z]{3,}[ ,]+){3,}[A-Z]{3,}!",
}

# Each lexicon votes at two thresholds on the fraction of matching words: trace (1+ matches) and marked (2+ matches).
TRACE_SHARE, MARKED_SHARE = 0.002, 0.008
_STEM_LENGTHS = range(3, 9)


class LabelingFunctionSet(NamedTuple):
    """A set of labeling functions: two per lexicon and one per pattern."""

    lexicons: Mapping[str, str]
    patterns: Mapping[str, str]

    def names(self) -> list[str]:
        """Return the labeling function names in the column order of the vote matrix."""
        return [
            *(
                f"{name} ({level})"
                for name in self.lexicons
                for level in ("trace", "marked")
            ),
            *self.patterns,
        ]

    def vote(self, texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
        """Return which functions fire on each text, given ``words`` from :func:`aerolake.llm.words.tokenize_normalized`."""
        votes = []
        for lexicon in self.lexicons.values():
            hits = words.totals(_matches_lexicon(words.vocabulary, lexicon.split()))
            votes.append(hits >= np.maximum(TRACE_SHARE * words.counts, 1))
            votes.append(hits >= np.maximum(MARKED_SHARE * words.counts, 2))
        votes += [
            flags(pc.match_substring_regex(texts, pattern))
            for pattern in self.patterns.values()
        ]
        return np.column_stack(votes)


def mine_lexicon(
    seed_df: DataFrame,
    min_texts: int = 3,
    min_precision: float = 0.6,
    max_candidates: int = 5_000,
) -> str:
    """Mine words and stems that indicate toxicity from a bounded sample of ``(text_key, text, label, weight)``.

    Spark counts the texts in which each term is salient and keeps the top ``max_candidates``. Greedy set cover then
    repeatedly selects the term covering the most uncovered toxic texts, weighted by precision. This excludes words
    that merely co-occur with a true indicator, such as those in a heavily duplicated text.
    """
    terms_df = map_texts(
        seed_df,
        _extract_salient_terms,
        "cue string, text_key bigint, label int, weight double, hits bigint",
    )
    term_stats_df = terms_df.groupBy("cue").agg(
        expr("collect_list(text_key) FILTER (WHERE label = 1) AS toxic"),
        expr("sum(hits * label) AS hits"),
        expr("sum(weight * label) / sum(weight) AS precision"),
    )
    candidates_df = term_stats_df.filter(
        (size("toxic") >= min_texts) & (col("precision") >= min_precision)
    )
    sort_cols = expr("-size(toxic) * precision"), desc("hits"), -length("cue"), "cue"
    candidates = candidates_df.orderBy(*sort_cols).take(max_candidates)

    heap = [
        (-len(row["toxic"]) * row["precision"], rank)
        for rank, row in enumerate(candidates)
    ]
    covered, selected_terms = set(), []
    while heap:
        priority, rank = heapq.heappop(heap)
        uncovered = set(candidates[rank]["toxic"]) - covered
        if len(uncovered) < min_texts:
            continue
        if priority == (
            updated_priority := -len(uncovered) * candidates[rank]["precision"]
        ):
            covered |= uncovered
            selected_terms.append(candidates[rank]["cue"])
        else:
            heapq.heappush(heap, (updated_priority, rank))
    return " ".join(selected_terms)


def _extract_salient_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each word and stem whose relative frequency in a text reaches ``TRACE_SHARE``, with that text's columns."""
    for batch in batches:
        words = tokenize_normalized(batch["text"])
        word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
        for stem_length in (None, *_STEM_LENGTHS):
            terms = words.vocabulary
            if stem_length:
                stems = pc.binary_join_element_wise(
                    pc.utf8_slice_codeunits(terms, 0, stem_length), "*", ""
                )
                terms = pc.if_else(word_lengths >= stem_length, stems, "")
            terms = terms.dictionary_encode()
            codes, hits, terms_per_text = unique_per_segment(
                terms.indices.to_numpy()[words.codes], words.counts
            )
            row_indices = counts_to_segment_ids(terms_per_text)
            is_salient = (hits >= TRACE_SHARE * words.counts[row_indices]) & flags(
                pc.not_equal(terms.dictionary, "")
            )[codes]
            text_cols = {
                name: batch[name].take(row_indices[is_salient])
                for name in ("text_key", "label", "weight")
            }
            yield pa.record_batch(
                {
                    "cue": terms.dictionary.take(codes[is_salient]),
                    **text_cols,
                    "hits": hits[is_salient],
                }
            )


def _matches_lexicon(vocabulary: pa.Array, entries: Sequence[str]) -> np.ndarray:
    is_exact_match = flags(pc.is_in(vocabulary, pa.array(entries, pa.string())))
    stems = [re.escape(entry[:-1]) for entry in entries if entry.endswith("*")]
    return (
        is_exact_match
        | flags(pc.match_substring_regex(vocabulary, f"^(?:{'|'.join(stems)})"))
        if stems
        else is_exact_match
    )
