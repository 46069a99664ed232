"""Detect and mask PII with a skip-chain conditional random field (CRF).

The corpus is unannotated, so the rules in `wetlane.llm.pii_rules` provide weak labels for a bounded
sample. Each training step hides a random half of the rule matches, and the CRF learns to recover them
from a token's shape, its neighbours and its other mentions. At inference, rule matches are observed
labels and the CRF adds what they miss, such as a later mention of a name first matched by a cue rule.
Tagging covers every token of every text and requires no shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wetlane.llm.arrays import (
    WORD_BYTES,
    Spans,
    Texts,
    make_byte_lookup,
    mix64,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    slice_batches,
)
from wetlane.llm.documents import KEY_TYPE, select_keyed_texts
from wetlane.llm.learning import Adam, Weights, collect_sample, sample_per_label
from wetlane.llm.pii_rules import PII_KINDS, PREFILTER_PATTERN, PiiSpan, find_rule_spans
from wetlane.llm.skip_chain import (
    SKIP_FEATURE_OFFSET,
    FEATURE_BITS,
    Beliefs,
    TokenGraph,
    initial_weights,
)
from wetlane.sources.workspace import write_scratch_table

LABELS = ("none", *PII_KINDS)

_TEXT_PADDING = "\n\n"
_CONNECTORS = make_byte_lookup(b".@_+-%/")
_TAGGING_BYTES = 2**17
_TRAINING_BYTES = 2**14


def _build_char_class_table() -> np.ndarray:
    """Map each byte value to four one-byte flags packed in a uint32: digit, uppercase, connector and at sign."""
    class_masks = [
        make_byte_lookup(string.digits.encode()),
        make_byte_lookup(string.ascii_uppercase.encode()),
        _CONNECTORS,
        make_byte_lookup(b"@"),
    ]
    return np.stack(class_masks, axis=1).view("<u4").ravel()


_CHAR_CLASS_TABLE = _build_char_class_table()


def _find_rule_spans(column: pa.Array) -> list[list[PiiSpan]]:
    prefilter_hits = pc.match_substring_regex(column, PREFILTER_PATTERN).to_pylist()
    return [
        find_rule_spans(text.as_py()) if hit else []
        for text, hit in zip(column, prefilter_hits, strict=True)
    ]


class _Tokens:
    """Tokenized texts. A token is one or more alphanumeric runs joined by single connectors, as in an email address."""

    def __init__(self, column: pa.Array, rule_spans: list[list[PiiSpan]]):
        padded = pc.binary_join_element_wise(
            _TEXT_PADDING, column.cast(pa.string()), _TEXT_PADDING, ""
        )
        self._texts = Texts.of(padded)
        lowered = Texts.of(pc.ascii_lower(padded))
        in_word = WORD_BYTES[self._texts.data]
        in_token = in_word.copy()
        gaps = np.flatnonzero(in_word[:-2] & ~in_word[1:-1] & in_word[2:]) + 1
        in_token[gaps] = _CONNECTORS[self._texts.data[gaps]]
        self._spans = Spans.where(in_token, self._texts.offsets)
        cue_labels = self.labels(
            [[span for span in spans if span.source == "cue"] for spans in rule_spans]
        )
        self.graph = self._describe(lowered, in_word, in_token, cue_labels)

    def _describe(
        self,
        lowered: Texts,
        in_word: np.ndarray,
        in_token: np.ndarray,
        cue_labels: np.ndarray,
    ) -> TokenGraph:
        data = self._texts.data
        starts = self._spans.starts
        ends = self._spans.ends
        doc_indices = self._spans.owners
        lengths = ends - starts
        prefix_sums = np.cumsum(_CHAR_CLASS_TABLE[data], dtype="<u4")
        class_counts = prefix_sums[ends - 1] - prefix_sums[starts - 1]
        digits, capitals, connectors, at_signs = (
            class_counts.view(np.uint8).reshape(-1, 4).T
        )
        is_numeric = digits + connectors == lengths
        token_class = (
            np.minimum(capitals, 2)
            + 3 * (digits > 0)
            + 3 * is_numeric
            + 9 * (at_signs > 0)
        ).astype(np.uint64)
        shape = token_class + (
            32 * np.minimum(lengths, 24) + 1024 * np.minimum(connectors, 4, dtype=int)
        ).astype(np.uint64)
        word_hash = lowered.hashes(starts, ends)
        separators = np.where(in_token, 0, data)
        left_context = (
            separators[starts - 2].astype(np.uint64) << 8 | separators[starts - 1]
        )
        has_prev = ~run_start_mask(doc_indices)
        neighbours = (
            np.roll(word_hash, 1) * has_prev,
            np.roll(shape, 1) * has_prev,
            np.roll(shape * has_prev, -1),
        )
        contexts = [left_context, separators[ends].astype(np.uint64), *neighbours]
        templates = np.array(
            [
                word_hash,
                shape + 1,
                *(32 * context + token_class + 1 for context in contexts),
            ]
        )
        multipliers = mix64(np.arange(1, len(templates) + 1, dtype=np.uint64)) | 1
        features = (templates * multipliers[:, None] >> (64 - FEATURE_BITS)).view(
            np.int64
        )

        def normalize(tokens: np.ndarray) -> Texts:
            positions = ranges(starts[tokens], lengths[tokens])
            word_mask = in_word[positions]
            return Texts(
                lowered.data[positions[word_mask]],
                lengths_to_offsets(word_mask)[lengths_to_offsets(lengths[tokens])],
            )

        # Mentions match if they are equal ignoring case and connectors. Short words and plain lowercase words
        # only count as mentions if they repeat a cue match in the same document.
        is_distinctive = (token_class > 0) & (lengths > 3)
        doc_has_cue = np.isin(doc_indices, doc_indices[cue_labels > 0])
        no_cue_mentions = np.flatnonzero(is_distinctive & ~doc_has_cue)
        cue_doc_tokens = np.flatnonzero(doc_has_cue)
        form_hashes = _hash_texts(
            Texts.of(
                pc.utf8_lower(
                    pc.utf8_upper(
                        normalize(cue_doc_tokens).to_arrow().cast(pa.string())
                    )
                )
            )
        )
        propagated_labels = _propagate_cue_labels(
            form_hashes, doc_indices[cue_doc_tokens], cue_labels[cue_doc_tokens]
        )
        is_mention = is_distinctive[cue_doc_tokens] | (propagated_labels > 0)
        mentions = np.append(no_cue_mentions, cue_doc_tokens[is_mention])

        # A plain word's own features would outweigh its skip edge, so repeats of a cue match use the
        # propagated label as their features instead.
        is_repeat = (propagated_labels > 0) & (cue_labels[cue_doc_tokens] == 0)
        features[:, cue_doc_tokens[is_repeat]] = (
            SKIP_FEATURE_OFFSET + propagated_labels[is_repeat]
        )
        return TokenGraph(
            features,
            doc_indices,
            mentions,
            np.append(_hash_texts(normalize(no_cue_mentions)), form_hashes[is_mention]),
        )

    def labels(self, spans_by_text: list[list[PiiSpan]]) -> np.ndarray:
        """Return the label of the first span that overlaps each token, or 0 if there is none."""
        labels = np.zeros(len(self._spans.starts), np.intp)
        for text_idx, spans in enumerate(spans_by_text):
            if spans:
                char_starts = self._character_starts(text_idx)
                for span in reversed(spans):
                    first = np.searchsorted(
                        self._spans.ends, char_starts[span.start], "right"
                    )
                    labels[
                        first : np.searchsorted(
                            self._spans.starts, char_starts[span.end]
                        )
                    ] = LABELS.index(span.kind)
        return labels

    def spans(self, labels: np.ndarray) -> list[list[PiiSpan]]:
        """Return each text's spans, merging consecutive tokens that share a non-zero label."""
        run_starts = np.flatnonzero(
            run_start_mask(labels) | run_start_mask(self.graph.documents)
        )
        runs = np.stack([run_starts, np.append(run_starts, len(labels))[1:] - 1])[
            :, labels[run_starts] > 0
        ]
        spans_by_text = [[] for _ in range(len(self._texts))]
        for text_idx in np.unique(self.graph.documents[runs[0]]):
            char_starts = self._character_starts(text_idx)
            for first, last in runs[:, self.graph.documents[runs[0]] == text_idx].T:
                start, end = np.searchsorted(
                    char_starts, [self._spans.starts[first], self._spans.ends[last]]
                ).tolist()
                spans_by_text[text_idx].append(
                    PiiSpan(LABELS[labels[first]], start, end, "tagger")
                )
        return spans_by_text

    def _character_starts(self, text: int) -> np.ndarray:
        start = self._texts.offsets[text] + len(_TEXT_PADDING)
        end = self._texts.offsets[text + 1]
        return start + np.flatnonzero(self._texts.data[start:end] & 0xC0 != 0x80)


def _tokenize_with_rule_spans(column: pa.Array) -> tuple[_Tokens, list[list[PiiSpan]]]:
    rule_spans = _find_rule_spans(column)
    return _Tokens(column, rule_spans), rule_spans


def _hash_texts(texts: Texts) -> np.ndarray:
    return texts.hashes(texts.offsets[:-1], texts.offsets[1:])


def _propagate_cue_labels(
    form_hashes: np.ndarray, doc_indices: np.ndarray, cue_labels: np.ndarray
) -> np.ndarray:
    """Give each token the label of a cue match with the same normalized form in its document, or 0.

    Part of a multi-token secret, like the `a` in `a!horse`, can be any common word, so such secrets
    are matched on bigrams.
    """
    name_label = LABELS.index("name")
    secret_label = LABELS.index("secret")
    keys = mix64(form_hashes + doc_indices.astype(np.uint64))
    bigrams = mix64(keys) + np.roll(keys, -1)
    secret_continues = (cue_labels == secret_label) & np.roll(
        (cue_labels == secret_label) & ~run_start_mask(doc_indices), -1
    )
    single_token_secret = (
        (cue_labels == secret_label) & ~secret_continues & ~np.roll(secret_continues, 1)
    )
    bigram_match = np.isin(bigrams, bigrams[secret_continues])
    is_secret = (
        np.isin(keys, keys[single_token_secret])
        | bigram_match
        | np.roll(bigram_match, 1)
    )
    return np.select(
        [is_secret, np.isin(keys, keys[cue_labels == name_label])],
        [secret_label, name_label],
    )


def mask(text: str, spans: list[PiiSpan]) -> str:
    """Replace each span in `text` with `[KIND]`. Overlapping spans are merged."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


@dataclass(frozen=True)
class PiiTagger:
    """Tags rule matches, plus any other token whose marginal probability for a PII kind exceeds `confidence`."""

    weights: Weights
    confidence: float = 0.8

    def find(self, docs: DataFrame, with_masked: bool = False) -> DataFrame:
        """Return each row's `doc_id`, its `spans` sorted by kind and start, and optionally the `masked` text.

        A null or empty text has no spans. Duplicate rows get the same spans, and extra columns are ignored.
        """
        span_type = pa.struct(
            {
                "kind": pa.string(),
                "start": pa.int64(),
                "end": pa.int64(),
                "source": pa.string(),
            }
        )

        def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, _TAGGING_BYTES):
                spans = self.tag(batch["text"])
                columns = {
                    "doc_id": batch["key"].field("doc_id"),
                    "spans": pa.array(spans, pa.list_(span_type)),
                }
                masked = (
                    {"masked": list(map(mask, batch["text"].to_pylist(), spans))}
                    if with_masked
                    else {}
                )
                yield pa.record_batch(columns | masked)

        schema = "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint, source: string>>"
        return select_keyed_texts(docs).mapInArrow(
            tag_batches, f"{schema}, masked string" if with_masked else schema
        )

    def tag(self, column: pa.Array) -> list[list[PiiSpan]]:
        tokens, rule_spans = _tokenize_with_rule_spans(column)
        observed = tokens.labels(rule_spans)
        marginals = Beliefs(self.weights, tokens.graph, observed).marginals
        labels = np.zeros_like(observed)
        confident = np.flatnonzero(
            (marginals[1:].max(axis=0) > self.confidence) & (observed == 0)
        )
        labels[confident] = 1 + marginals[1:, confident].argmax(axis=0)
        return [
            sorted(
                matched + predicted,
                key=lambda span: (PII_KINDS.index(span.kind), span.start),
            )
            for matched, predicted in zip(rule_spans, tokens.spans(labels), strict=True)
        ]


@dataclass(frozen=True)
class PiiTrainer:
    """Trains a `PiiTagger` on a stratified sample.

    The sample has up to `sample_rows` texts and `sample_bytes` bytes per PII kind, with the same limits
    for texts that match no rule.
    """

    sample_rows: int = 150
    sample_bytes: int = 2**18
    steps: int = 300

    def fit(self, docs: DataFrame) -> PiiTagger:
        """Train a tagger. With no training text, it only propagates rule matches to other mentions."""
        texts = select_keyed_texts(docs)
        kinds = write_scratch_table(
            texts.mapInArrow(_explode_pii_kinds, f"key {KEY_TYPE}, label string"),
            "kinds",
        )
        sampled = sample_per_label(kinds, "key", self.sample_rows)
        return self.fit_sample(
            collect_sample(
                texts.join(F.broadcast(sampled), "key").distinct(), self.sample_bytes
            )
        )

    def fit_sample(self, sample: pa.Table) -> PiiTagger:
        rng = np.random.default_rng(0)
        weights = initial_weights(len(LABELS))
        optimiser = Adam(weights)
        columns = (
            batch["text"]
            for batch in slice_batches(sample.to_batches(), _TRAINING_BYTES)
        )
        minibatches = [_tokenize_with_rule_spans(column) for column in columns]
        for lr, (tokens, rule_spans) in zip(
            np.linspace(0.15, 0.02, self.steps), cycle(minibatches), strict=False
        ):
            targets = tokens.labels(rule_spans)
            hubs, spokes = tokens.graph.skip_edges(targets)
            targets[spokes] = np.where(
                targets[spokes] > 0, targets[spokes], targets[hubs]
            )
            observed = tokens.labels(
                [[span for span in spans if rng.random() < 0.5] for spans in rule_spans]
            )
            optimiser.step(
                Beliefs(weights, tokens.graph, targets * (observed > 0)).gradients(
                    targets
                ),
                lr,
            )
        return PiiTagger(weights)


def _explode_pii_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per PII kind that the rules match in a text, or a single `none` row if nothing matches."""
    for batch in slice_batches(batches):
        kinds = [
            sorted({span.kind for span in spans}) or LABELS[:1]
            for spans in _find_rule_spans(batch["text"])
        ]
        row_indices = np.repeat(
            np.arange(batch.num_rows), [len(row_kinds) for row_kinds in kinds]
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                "label": [kind for row_kinds in kinds for kind in row_kinds],
            }
        )
