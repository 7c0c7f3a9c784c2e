"""Tag toxic spans with a linear-chain conditional random field (CRF).

The CRF tags each word as toxic or clean from its lexical features (whole word, prefixes and
suffix) and its neighbours' tags. It is trained on span-annotated texts. When only document-level
labels are available, token labels are inferred from them first.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelbook.llm.batches import to_list_array, apply_text_udf, whole_text
from keelbook.llm.chain_crf import forward_backward
from keelbook.llm.training import bounded_sample, sample_labelled_texts
from keelbook.llm.words import LETTER_OR_DIGIT, EncodedWords, to_utf8_buffer

MAX_EXAMPLES = 5000
MAX_EXAMPLE_CHARS = 20_000

_PREDICTION_SCHEMA = (
    "score double, spans array<struct<start: long, end: long, probability: double>>"
)
_OUTER_PUNCTUATION = "“”‘’„«»¿¡…–— "
_PREFIX_LENGTHS = (4, 5, 7)

_STEPS = 600
_TOKENS_PER_STEP = 8192
_LEARNING_RATE = 1.0

# A cue must occur in this many toxic documents, and this fraction of its documents must be toxic.
_MIN_CUE_DOCUMENTS = 2
_MIN_CUE_PRECISION = 0.75
_STRONG_CUE_PRECISION = 0.9
_ATTRIBUTION_PASSES = 12
_MIN_ATTRIBUTION = 0.06


@dataclass(frozen=True)
class _TokenFeatures:
    """`features[j, i]` is the index in `names` of feature j of vocabulary entry i."""

    words: EncodedWords
    names: pa.Array
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenFeatures:
        words = EncodedWords.of(texts, LETTER_OR_DIGIT)
        encoded = _feature_names(words).dictionary_encode()
        return cls(
            words,
            encoded.dictionary,
            encoded.indices.to_numpy().reshape(_N_FEATURES, -1),
        )


_N_FEATURES = len(_PREFIX_LENGTHS) + 2


def _feature_names(words: EncodedWords) -> pa.Array:
    """Return the vocabulary's words ("^word$"), then prefixes ("^wor"), then suffixes ("ord$")."""
    start, end, separator = (
        pa.scalar(marker, words.vocabulary.type) for marker in ("^", "$", "")
    )
    normalized = pc.utf8_lower(pc.utf8_trim(words.vocabulary, _OUTER_PUNCTUATION))
    anchored = pc.binary_join_element_wise(start, normalized, end, separator)
    prefixes = [
        pc.utf8_slice_codeunits(anchored, 0, length + 1) for length in _PREFIX_LENGTHS
    ]
    return pa.concat_arrays(
        [anchored, *prefixes, pc.utf8_slice_codeunits(anchored, -5)]
    )


def _is_first_word(words: EncodedWords) -> np.ndarray:
    return np.diff(words.owners, prepend=-1) > 0


def _char_spans(
    texts: pa.Array, words: EncodedWords, token_indices: np.ndarray
) -> np.ndarray:
    """Return the start and end offsets of the given words in their texts, in code points."""
    data, text_offsets = to_utf8_buffer(texts)
    continuations = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
    text_starts = text_offsets[words.owners[token_indices], None]
    byte_spans = words.byte_spans()[token_indices]
    n_continuations = continuations.searchsorted(
        text_starts + byte_spans
    ) - continuations.searchsorted(text_starts)
    return byte_spans - n_continuations


@dataclass(frozen=True)
class ToxicityModel:
    """CRF parameters: feature names and weights, toxic-tag bias, and tag transition scores."""

    names: pa.Array
    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def find(self, texts: pa.Array) -> list:
        """Return the toxicity score and toxic spans of each text."""
        words = EncodedWords.of(texts, LETTER_OR_DIGIT)
        feature_ids = (
            pc.index_in(_feature_names(words), self.names).fill_null(-1).to_numpy()
        )
        vocab_scores = (
            np.append(self.weights, 0)[feature_ids].reshape(_N_FEATURES, -1).sum(axis=0)
        )
        is_first = _is_first_word(words)
        marginals, _ = forward_backward(
            vocab_scores[words.codes] + self.bias, is_first, self.transitions
        )

        toxic_indices = np.flatnonzero(marginals >= 0.5)
        span_starts = np.flatnonzero(
            (np.diff(toxic_indices, prepend=-2) > 1) | is_first[toxic_indices]
        )
        offsets = _char_spans(texts, words, toxic_indices)
        ends, max_probs = (
            np.maximum.reduceat(x, span_starts)
            for x in (offsets[:, 1], marginals[toxic_indices])
        )
        spans = pa.StructArray.from_arrays(
            [offsets[span_starts, 0], ends, max_probs], ["start", "end", "probability"]
        )
        return [
            -np.expm1(-words.totals(marginals**2)),
            to_list_array(spans, toxic_indices[span_starts].searchsorted(words.bounds)),
        ]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's doc_id, `score` from 0 to 1, and the toxic `spans` in its full text.

    The score is 1 - exp(-sum of the words' squared marginals): one word with marginal 1 gives 0.63
    and two give 0.86, while the small marginals of a long clean text are negligible. A span is a
    run of words with marginals of at least 0.5; it has `start` and `end` as code point offsets,
    and its highest marginal as `probability`.

    A null or empty text scores 0 and has no spans. Duplicate texts and rows get identical results,
    and empty input returns no rows. Other columns are ignored.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)
    prediction = apply_text_udf(
        docs.sparkSession,
        lambda texts: model_broadcast.value.find(texts),
        _PREDICTION_SCHEMA,
    )
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def fit_from_spans(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_chars: int = MAX_EXAMPLE_CHARS,
) -> ToxicityModel:
    """Train on rows of `text` and `spans`, an array of structs with code point `start` and `end`.

    A word is toxic if it starts inside a span. Up to `max_examples` rows are sampled from those
    with at most `max_example_chars` characters. If no word is toxic, the model predicts no spans.
    """
    eligible_df = examples.select(whole_text().alias("text"), "spans").filter(
        F.length("text") <= max_example_chars
    )
    table = bounded_sample(eligible_df, "text", max_examples).toArrow().sort_by("text")
    texts = table["text"].combine_chunks()
    tokens = _TokenFeatures.of(texts)
    starts = _char_spans(texts, tokens.words, np.arange(len(tokens.words.codes)))[:, 0]
    tags = np.zeros(len(starts), np.bool_)
    for spans, (doc_start, doc_end) in zip(
        table["spans"].to_pylist(), pairwise(tokens.words.bounds)
    ):
        for span in spans or []:
            low, high = doc_start + starts[doc_start:doc_end].searchsorted(
                [span["start"], span["end"]]
            )
            tags[low:high] = True
    return _train(tokens, tags)


def fit_from_document_labels(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_example_chars: int = MAX_EXAMPLE_CHARS,
) -> ToxicityModel:
    """Train from document-level `labels`, with doc_id and a 0/1 column named by `label_col`.

    Up to `max_examples` labelled documents are sampled, then those over `max_example_chars`
    characters are dropped. Null and unmatched labels are ignored. With no toxic examples, as for
    empty input, the model predicts no spans. Features are derived from the text only.
    """
    examples_df = sample_labelled_texts(
        docs, labels, label_col, max_examples
    ).withColumn("text", whole_text())
    table = (
        examples_df.filter(F.length("text") <= max_example_chars)
        .toArrow()
        .sort_by("doc_id")
    )
    tokens = _TokenFeatures.of(table["text"].combine_chunks())
    return _train(tokens, _infer_token_labels(tokens, table["label"].to_numpy() == 1))


def _infer_token_labels(tokens: _TokenFeatures, is_toxic: np.ndarray) -> np.ndarray:
    """Infer token labels by attributing each toxic document's label to individual words.

    Cues are features that occur almost only in toxic documents. Many are spurious, caused by chance
    or duplicate documents. Each toxic document therefore distributes one unit of attribution among
    its cues, in proportion to their current scores. Iterating concentrates it on the few cues that
    explain many documents. A redundant cue is still kept if its support is too high to be chance.
    """
    words, n_names = tokens.words, len(tokens.names)
    doc_indices, vocab_indices = _distinct_pairs(words.owners, words.codes)
    doc_indices, features = _distinct_pairs(
        np.tile(doc_indices, _N_FEATURES), tokens.features[:, vocab_indices].ravel()
    )
    doc_freq = np.bincount(features, minlength=n_names)
    toxic_doc_freq = np.bincount(features[is_toxic[doc_indices]], minlength=n_names)
    is_cue = toxic_doc_freq >= np.maximum(
        _MIN_CUE_DOCUMENTS, _MIN_CUE_PRECISION * doc_freq
    )
    is_candidate = is_cue[features] & is_toxic[doc_indices]
    doc_indices = doc_indices[is_candidate]
    cues = features[is_candidate]

    attribution = is_cue.astype(float)
    for _ in range(_ATTRIBUTION_PASSES):
        responsibilities = (
            attribution[cues] / np.bincount(doc_indices, attribution[cues])[doc_indices]
        )
        attribution = np.bincount(cues, responsibilities, n_names) / (
            doc_freq + _MIN_CUE_DOCUMENTS
        )
    # Every rare word in a duplicated document becomes a cue, so downweight cue-heavy documents.
    n_cues = np.bincount(doc_indices)
    median_cues = np.median(n_cues[n_cues > 0]) if len(cues) else 0
    support = np.bincount(
        cues, np.minimum(1, median_cues / n_cues[doc_indices]), n_names
    )
    expected_false_cues = (
        n_names * ((is_toxic.sum() + 1) / (len(is_toxic) + 2)) ** support
    )
    attribution[
        (expected_false_cues < 1) & (toxic_doc_freq >= _STRONG_CUE_PRECISION * doc_freq)
    ] = 1
    is_toxic_word = attribution[tokens.features].sum(axis=0) >= _MIN_ATTRIBUTION
    return is_toxic_word[words.codes] & is_toxic[words.owners]


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(left.astype(np.int64) << 32 | right)
    packed = packed[np.diff(packed, prepend=-1) > 0]
    return (packed >> 32).astype(np.int32), packed.astype(np.int32)


def _train(tokens: _TokenFeatures, tags: np.ndarray) -> ToxicityModel:
    """Maximise the tags' conditional likelihood with AdaGrad, on shuffled contiguous batches."""
    is_first = _is_first_word(tokens.words)
    bias = float(np.log((tags.sum() + 1) / (len(tags) + 1e6)))
    weights = np.zeros(len(tokens.names))
    transitions = np.zeros((2, 2))
    weight_sq_grads = np.full_like(weights, 0.1)
    transition_sq_grads = np.full((2, 2), 100.0)
    batch_starts = np.random.default_rng(0).permutation(
        np.arange(0, len(tags), _TOKENS_PER_STEP)
    )
    for start in np.resize(
        batch_starts, max(_STEPS, 2 * len(batch_starts)) if tags.any() else 0
    ):
        batch = slice(start, start + _TOKENS_PER_STEP)
        features = tokens.features[:, tokens.words.codes[batch]]
        targets = tags[batch]
        is_start = np.append(True, is_first[batch][1:])
        marginals, expected = forward_backward(
            weights[features].sum(axis=0) + bias, is_start, transitions
        )

        active_ids, inverse = np.unique(features, return_inverse=True)
        gradient = np.bincount(
            inverse.ravel(), np.tile(targets - marginals, _N_FEATURES)
        )
        weight_sq_grads[active_ids] += gradient**2
        weights[active_ids] += (
            _LEARNING_RATE * gradient / np.sqrt(weight_sq_grads[active_ids])
        )
        observed = np.bincount(
            (2 * targets[:-1] + targets[1:])[~is_start[1:]], minlength=4
        ).reshape(2, 2)
        transition_sq_grads += (observed - expected) ** 2
        transitions += (
            0.1 * _LEARNING_RATE * (observed - expected) / np.sqrt(transition_sq_grads)
        )
    keep_mask = np.abs(weights) > 0.01
    return ToxicityModel(
        tokens.names.filter(keep_mask), weights[keep_mask], bias, transitions
    )
