"""Quality filtering by weak supervision: rules vote, and their accuracy is learned without labels.

Requiring every rule to pass lets the least accurate rule dominate. Instead, each rule is a
labelling function that votes for a document, votes against it or abstains. Expectation-maximisation
(EM) estimates each rule's accuracy from agreement between rules across the corpus, and documents
are filtered on their posterior probability of being high quality.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, exp, expr, get, lit, when

from keelbook.llm.batches import apply_text_udf
from keelbook.llm.training import sigmoid
from keelbook.llm.words import EncodedWords, byte_table, pair_codes, to_utf8_buffer
from keelbook.session import checkpoint

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_REPEAT_WINDOW = 3
_SYMBOLS = byte_table(rb"[#*$%&|<>]")
_SENTENCE_ENDS = tuple(char.encode() for char in '.?!"”»。')
_WORD_PATTERNS = {
    "n_plain_words": r"""^["'(“«¿¡]?\pL[\p{Ll}\p{Lo}\pM'’-]*["')”»]?[.,;:?!]?["')”»]?$""",
    "n_function_words": r"^\p{Ll}{1,3}[.,]?$",
    "n_capital_words": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "n_letterless_words": r"^\PL+$",
    "n_exclaimed_words": r"[!?]{2}",
}
_METRIC_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_ended_lines",
    "n_distinct_words",
    "n_stuttered_words",
    *_WORD_PATTERNS,
)

# Fitting collects one count per vote combination to the driver.
_MAX_VOTE_PATTERNS = 1_000_000
_MAX_ITERATIONS = 200
# Prior pseudo-counts for each rule, equivalent to ten bad and ten good documents. Each row holds
# the counts of negative votes, abstentions and positive votes.
_TWO_SIDED_PRIOR = [[4, 3, 3], [0.2, 1.8, 8]]
_ONE_SIDED_PRIOR = [[4, 6, 1e-9], [0.2, 9.8, 1e-9]]


@dataclass(frozen=True)
class Rule:
    """A labelling function defined by SQL predicates on text metrics. Abstains if neither holds."""

    name: str
    against: str
    in_favour: str | None = None

    def vote(self) -> Column:
        return (
            when(expr(self.against), -1)
            .when(expr(self.in_favour or "false"), 1)
            .otherwise(0)
        )


RULES = (
    Rule(
        "plain_words", "n_plain_words < 0.6 * n_words", "n_plain_words > 0.8 * n_words"
    ),
    Rule(
        "function_words",
        "n_function_words < 0.06 * n_words",
        "n_function_words > 0.12 * n_words",
    ),
    Rule(
        "variety",
        "n_distinct_words < 3 * sqrt(n_words)",
        "n_distinct_words > 5 * sqrt(n_words)",
    ),
    Rule(
        "ended_lines", "n_ended_lines < 0.3 * n_lines", "n_ended_lines > 0.8 * n_lines"
    ),
    Rule("word_length", "word_chars < 3 * n_words OR word_chars > 10 * n_words"),
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("letterless_words", "n_letterless_words > 0.2 * n_words"),
    Rule("capitals", "n_capital_words > 0.2 * n_words"),
    Rule("exclamations", "n_exclaimed_words > 0.1 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", "n_repeat_words > 0.35 * n_words"),
    Rule("stutter", "n_stuttered_words > 0.15 * n_words"),
)


@dataclass(frozen=True)
class LabelModel:
    """Naive Bayes model over rule votes.

    `rates[r, quality, vote + 1]` is P(vote | quality) for rule r, with quality 0 (bad) or 1 (good).
    Rates are class-conditional, so a positive vote that is equally likely for bad documents
    carries no weight.
    """

    rules: Sequence[Rule]
    good_share: float
    rates: np.ndarray

    @property
    def accuracies(self) -> dict[str, float]:
        """Estimated accuracy of each rule, excluding abstentions."""
        joint = self.rates * [[1 - self.good_share], [self.good_share]]
        correct = joint[:, 0, 0] + joint[:, 1, 2]
        incorrect = joint[:, 1, 0] + joint[:, 0, 2]
        return {
            rule.name: accuracy
            for rule, accuracy in zip(
                self.rules, (correct / (correct + incorrect)).tolist()
            )
        }

    @property
    def prior(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    @property
    def evidence(self) -> np.ndarray:
        """Log-likelihood ratio of each vote, clipped so only negative votes lower the log odds."""
        return np.log(self.rates[:, 1] / self.rates[:, 0]).clip(
            [-np.inf, 0, 0], [0, np.inf, np.inf]
        )

    def probability(self) -> Column:
        """Return the posterior probability that a document is high quality, given its metrics."""
        rule_weights = zip(self.rules, self.evidence.tolist())
        log_odds = sum(
            (get(lit(weights), rule.vote() + 1) for rule, weights in rule_weights),
            lit(self.prior),
        )
        return 1 / (1 + exp(-log_odds))


def apply_quality_rules(
    docs_df: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Score each document with the quality rules and flag whether to keep it.

    Returns doc_id, the text metrics, `base_failed`, `quality_probability`, `kept` and `objections`.
    `base_failed` flags texts too short or too repetitive to evaluate; they are never kept.
    `objections` lists the rules that voted against the document.

    Null or empty text has no words and fails the base check. Metrics cover the full text. Duplicate
    rows are each scored and each count towards the fit. The `min_probability` threshold is
    inclusive. Empty input returns no rows. Other columns are ignored.
    """
    metrics_df = checkpoint(compute_text_metrics(docs_df))
    probability = fit_label_model(metrics_df, rules).probability()
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    failed_rules = [when(rule.vote() < 0, rule.name) for rule in rules]
    leading_cols = ["doc_id", *_METRIC_NAMES[:5]]
    return metrics_df.select(
        *leading_cols,
        base_failed.alias("base_failed"),
        (~base_failed & (probability >= min_probability)).alias("kept"),
        probability.alias("quality_probability"),
        concat_ws(",", *failed_rules).alias("objections"),
        *_METRIC_NAMES[5:],
    )


def compute_text_metrics(docs_df: DataFrame) -> DataFrame:
    """Return doc_id and the metrics used by the rules. Words are split on ASCII whitespace.

    `word_chars` counts code points in words, `n_dup_lines` counts non-blank lines that duplicate an
    earlier line, and `n_repeat_words` counts words covered by a trigram repeated in the document.
    """
    schema = ", ".join(f"{name} long" for name in _METRIC_NAMES)
    metrics_col = apply_text_udf(docs_df.sparkSession, _compute_slice_metrics, schema)
    return docs_df.select("doc_id", metrics_col.alias("measured")).select(
        "doc_id", "measured.*"
    )


def fit_label_model(metrics_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate rule accuracies from all documents, assuming votes are independent given quality.

    Documents with the same votes are indistinguishable to the model, so Spark aggregates the corpus
    to one count per vote combination and EM runs on those counts on the driver.
    """
    if math.prod(3 if rule.in_favour else 2 for rule in rules) > _MAX_VOTE_PATTERNS:
        raise ValueError(
            f"these rules allow over {_MAX_VOTE_PATTERNS} combinations of votes"
        )
    pattern_rows = (
        metrics_df.groupBy(*[rule.vote().alias(rule.name) for rule in rules])
        .count()
        .collect()
    )
    pattern_matrix = np.array(sorted(pattern_rows), np.int64).reshape(
        -1, len(rules) + 1
    )
    votes = pattern_matrix[:, :-1].T + 1
    doc_counts = pattern_matrix[:, -1]

    prior = np.array(
        [_TWO_SIDED_PRIOR if rule.in_favour else _ONE_SIDED_PRIOR for rule in rules]
    )
    model = LabelModel(rules, 0.5, prior / prior.sum(axis=2, keepdims=True))
    for _ in range(_MAX_ITERATIONS):
        posterior = sigmoid(
            model.prior + np.take_along_axis(model.evidence, votes, axis=1).sum(axis=0)
        )
        class_counts = doc_counts * (1 - posterior), doc_counts * posterior
        counts = prior + [
            [np.bincount(rule_votes, weights, 3) for weights in class_counts]
            for rule_votes in votes
        ]
        good_share = (class_counts[1].sum() + 1) / (doc_counts.sum() + 2)
        previous_rates = model.rates
        model = LabelModel(
            rules, good_share, counts / counts.sum(axis=2, keepdims=True)
        )
        if np.allclose(previous_rates, model.rates, rtol=0, atol=1e-8):
            break
    return model


def _compute_slice_metrics(texts: pa.Array) -> list[np.ndarray]:
    words = EncodedWords.of(texts)
    doc_indices = words.owners
    vocab_bytes, vocab_offsets = to_utf8_buffer(words.vocabulary)
    symbol_offsets = np.flatnonzero(
        np.frombuffer(vocab_bytes.translate(_SYMBOLS), np.bool_)
    )
    vocab_metrics = {
        "word_chars": pc.utf8_length(words.vocabulary),
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, vocab_offsets)),
        **{
            name: pc.match_substring_regex(words.vocabulary, pattern)
            for name, pattern in _WORD_PATTERNS.items()
        },
    }
    metrics = {
        name: words.totals(np.asarray(values)[words.codes])
        for name, values in vocab_metrics.items()
    }

    doc_word_codes = pair_codes(doc_indices, words.codes)
    # Codes are assigned in order of first occurrence, so the running maximum rises at each new word.
    metrics["n_distinct_words"] = words.totals(
        np.diff(np.maximum.accumulate(doc_word_codes), prepend=-1)
    )
    metrics["n_stuttered_words"] = words.totals(
        np.diff(doc_word_codes, prepend=-1) == 0
    )
    metrics["n_repeat_words"] = words.totals(_in_repeated_window(words, doc_indices))
    metrics["n_words"] = words.counts
    line_counts = [
        _count_lines(text) for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    metrics["n_lines"], metrics["n_dup_lines"], metrics["n_ended_lines"] = np.array(
        line_counts
    ).T
    return [metrics[name] for name in _METRIC_NAMES]


def _in_repeated_window(words: EncodedWords, doc_indices: np.ndarray) -> np.ndarray:
    windows = words.windows(_REPEAT_WINDOW)
    ngram_codes = pair_codes(doc_indices[windows.starts], windows.identities())
    repeated_starts = windows.starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    is_covered = np.zeros(len(words.codes), np.bool_)
    is_covered[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return is_covered


def _count_lines(text: bytes) -> tuple[int, int, int]:
    """Count non-blank lines as (total, duplicates, lines ending in terminal punctuation)."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_terminated = sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in lines)
    return len(lines), len(lines) - len(set(lines)), n_terminated
