"""Toxicity scoring with a weighted grammar of abusive clauses, fitted to labelled documents.

A text's log odds sum only its highest-weighted clauses, so long texts neither dilute an insult nor accumulate score
from harmless clauses. Training on labels adds insult terms (whole words or stems) and adjusts the grammar's weights.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc, make_valid_utf8, xxhash64

from latelane.functions.columns import named_columns
from latelane.llm.abuse_grammar import (
    CONJUNCTIONS,
    PRIOR_BIAS,
    PRIOR_WEIGHTS,
    WORD_CLASSES,
    compose_grammar,
)
from latelane.llm.batches import slice_batches
from latelane.llm.shipping import broadcast
from latelane.session import scratch

THRESHOLD = 0.7
MAX_SCORED_CLAUSES = 3
# A term is either a whole word or a stem of one of these lengths followed by a `*` suffix wildcard.
STEM_LENGTHS = range(3, 9)
# Minimum number of toxic documents containing a learned term, and minimum fraction of its documents that are toxic.
MIN_DOCUMENTS, MIN_PRECISION = 2, 0.5
# A toxic document is covered once it has this many insults. A new term must improve coverage by at least MIN_GAIN.
EXPLAINING_INSULTS, MIN_GAIN = 2, 4

_WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
_TOKEN = re.compile(rf"""{_WORD.pattern}|[",“”„«»]""")
# Sentence punctuation inside a quotation of up to 400 characters does not end the enclosing clause.
_CLAUSE = re.compile(r"""(?:["“„«][^"“”„«»\n]{0,400}["“”»]|[^.!?;\n"“„«]+|["“„«])+""")
_CONJUNCTION = re.compile(rf"\b(?:{'|'.join(CONJUNCTIONS)})\b")


class Clause(NamedTuple):
    weight: float
    patterns: tuple[str, ...]
    text: str


def _normalise_text(text: str | None) -> str:
    return (text or "").lower().replace("’", "'")


def _iter_texts(values: pa.Array) -> Iterator[str]:
    for batch in slice_batches([pa.record_batch({"text": values})], "text"):
        yield from batch["text"].to_pylist()


def _extract_terms(words: Iterable[str]) -> set[str]:
    """Return the distinct words and their stems."""
    terms = set(words)
    stems = {word[:-1] for word in terms}
    for length in reversed(STEM_LENGTHS):
        stems = {stem[:length] for stem in stems}
        terms.update([f"{stem}*" for stem in stems if len(stem) == length])
    return terms


class ToxicityModel:
    """The abuse grammar extended with `learned` insult terms and fitted weights. The defaults need no training."""

    def __init__(
        self,
        learned: Sequence[str] = (),
        weights: Mapping[str, float] = PRIOR_WEIGHTS,
        bias: float = PRIOR_BIAS,
    ):
        self.learned = tuple(learned)
        self.weights = dict(weights)
        self.bias = bias
        self._grammar = compose_grammar()
        self._stems = tuple(term[:-1] for term in learned if term.endswith("*"))
        self._classes = {term: "insult" for term in learned if not term.endswith("*")}
        self._classes |= {
            word: name for name, words in WORD_CLASSES.items() for word in words.split()
        }
        self._triggers = ahocorasick.Automaton()
        for word in (
            *self._stems,
            *(
                word
                for word, name in self._classes.items()
                if name in ("insult", "harm")
            ),
        ):
            self._triggers.add_word(word, len(word))
        self._triggers.make_automaton()

    def word_class(self, word: str) -> str:
        return self._classes.get(word) or (
            "insult" if word[:-1].startswith(self._stems) else "word"
        )

    def _may_match(self, text: str) -> bool:
        """Prefilter for a word that starts with an insult or harm verb, since every weighted path requires one."""
        return any(
            end < length or not text[end - length].isalnum()
            for end, length in self._triggers.iter(text)
        )

    def clauses(self, text: str | None) -> list[Clause]:
        """Return the highest-weighted clauses in the text, lowercased. Negation only cancels its own clause's match."""
        text, scored_clauses = _normalise_text(text), []
        if self._may_match(text):
            for sentence in filter(self._may_match, _CLAUSE.findall(text)):
                for clause in _CONJUNCTION.split(sentence):
                    symbols = map(self.word_class, _TOKEN.findall(clause))
                    scored_clauses.append(
                        Clause(
                            *self._grammar.best_path(symbols, self.weights),
                            clause.strip(),
                        )
                    )
        return heapq.nlargest(
            MAX_SCORED_CLAUSES,
            (clause for clause in scored_clauses if clause.weight > 0),
        )

    def probability(self, clauses: Iterable[Clause]) -> float:
        return 0.5 + 0.5 * math.tanh(
            (self.bias + sum(clause.weight for clause in clauses)) / 2
        )

    def _judged(self, docs: DataFrame) -> Column:
        model_bc = broadcast(docs.sparkSession, self)
        clause_type = pa.struct(
            [
                ("weight", pa.float64()),
                ("patterns", pa.list_(pa.string())),
                ("text", pa.string()),
            ]
        )

        @arrow_udf(
            "score double, clauses array<struct<weight: double, patterns: array<string>, text: string>>"
        )
        def score_texts(texts: pa.Array) -> pa.Array:
            rows = [
                (model_bc.value.probability(clauses), clauses)
                for clauses in map(model_bc.value.clauses, _iter_texts(texts))
            ]
            return pa.array(
                rows,
                pa.struct(
                    [("score", pa.float64()), ("clauses", pa.list_(clause_type))]
                ),
            )

        return score_texts(make_valid_utf8("text"))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace `score` (0 to 1) and the `clauses` that contribute to it, without a shuffle.

        Reads only `text`, without truncation. Null or empty text scores the same as harmless text. All rows and
        columns are preserved, including duplicate rows.
        """
        prediction = self._judged(docs)
        return docs.withColumns(
            {"score": prediction["score"], "clauses": prediction["clauses"]}
        )

    def keep_clean(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below `threshold`, unchanged."""
        return docs.filter(self._judged(docs)["score"] < threshold)


def _candidate_terms(sample: DataFrame, max_terms: int) -> dict[str, int]:
    """Map terms that occur mostly in toxic documents to the number of clean documents that contain them."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", 4 << 20):
            counts_by_label = Counter(), Counter()
            for text, toxic in zip(
                batch["text"].to_pylist(), batch["toxic"].to_pylist()
            ):
                counts_by_label[toxic].update(
                    _extract_terms(_WORD.findall(_normalise_text(text)))
                )
            for toxic, counts in enumerate(counts_by_label):
                if counts:
                    labels = np.full(len(counts), bool(toxic))
                    yield pa.record_batch(
                        {
                            "term": list(counts),
                            "toxic": labels,
                            "documents": list(counts.values()),
                        }
                    )

    candidates = (
        sample.mapInArrow(count_terms, "term string, toxic boolean, documents long")
        .groupBy("term")
        .agg(
            *named_columns(
                toxic="sum(if(toxic, documents, 0))",
                clean="sum(if(toxic, 0, documents))",
            )
        )
        .filter(
            f"toxic >= {MIN_DOCUMENTS} AND toxic >= {MIN_PRECISION} * (toxic + clean)"
        )
    )
    return dict(
        candidates.orderBy(desc("toxic"), "term")
        .limit(max_terms)
        .select("term", "clean")
        .collect()
    )


def _learn_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Select insult terms by greedy set cover over the toxic documents.

    A word that only co-occurs with insults, such as in near-duplicates of one toxic text, adds no coverage
    by the time it is considered.
    """
    clean_doc_counts = _candidate_terms(sample, max_terms)
    context_bc = broadcast(
        sample.sparkSession, (ToxicityModel(), frozenset(clean_doc_counts))
    )

    @arrow_udf("missing int, terms array<string>")
    def compute_coverage(texts: pa.Array) -> pa.Array:
        """Return each text's coverage deficit after built-in insults, and each candidate once per insult it adds."""
        (prior_model, candidates), rows = context_bc.value, []
        for text in _iter_texts(texts):
            words = _WORD.findall(_normalise_text(text))
            deficit = max(
                EXPLAINING_INSULTS
                - sum(prior_model.word_class(word) == "insult" for word in words),
                0,
            )
            hits = Counter(
                term
                for word in set(words)
                if deficit
                for term in _extract_terms([word]) & candidates
            )
            rows.append(
                (
                    deficit,
                    [
                        term
                        for term, count in hits.items()
                        for _ in range(min(count, deficit))
                    ],
                )
            )
        return pa.array(
            rows, pa.struct([("missing", pa.int32()), ("terms", pa.list_(pa.string()))])
        )

    deficits, coverage = [], defaultdict(Counter)
    for ((deficit, terms),) in (
        sample.filter("toxic").select(compute_coverage("text")).collect()
    ):
        for term in terms:
            coverage[term][len(deficits)] += 1
        deficits.append(deficit)

    def get_priority(term: str) -> tuple:
        """Order by descending gain. Ties favour the most specific term, to limit false positives."""
        gain = (
            sum(
                min(hits, deficits[doc_index])
                for doc_index, hits in coverage[term].items()
            )
            - clean_doc_counts[term]
        )
        return -gain, term.endswith("*"), -len(term), term

    learned = []
    heap = sorted(map(get_priority, coverage))
    while heap and -heap[0][0] >= MIN_GAIN:
        term = heap[0][-1]
        if (priority := get_priority(term)) > heap[0]:
            heapq.heapreplace(heap, priority)
            continue
        learned.append(heapq.heappop(heap)[-1])
        for doc_index, hits in coverage[term].items():
            deficits[doc_index] = max(deficits[doc_index] - hits, 0)
    return learned


def _fit_weights(sample: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit a logistic regression on pattern match counts, regularised towards the model's current weights.

    The prior penalises scaling all weights together far less than changing them independently. Patterns absent
    from the training data therefore keep their relative weights, and a negation still cancels an insult.
    """
    names = list(model.weights)
    count_exprs = [
        f"size(filter(flatten(clauses.patterns), name -> name = '{name}'))"
        for name in names
    ]
    grouped = model.score(sample).groupBy(
        *named_columns(matches=f"array({', '.join(count_exprs)}, 1)")
    )
    rows = grouped.agg(
        *named_columns(toxic="count_if(toxic)", documents="count(*)")
    ).collect()
    if not rows:
        return model
    features, toxic_counts, doc_counts = (
        np.array(column, float) for column in zip(*sorted(rows))
    )
    prior = np.array([*model.weights.values(), model.bias])
    precision = np.linalg.inv(
        np.diag([0.5] * len(names) + [4.0]) + 0.25 * np.outer(prior, prior)
    )

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        delta = weights - prior
        return (
            doc_counts @ np.logaddexp(0, logits)
            - toxic_counts @ logits
            + delta @ precision @ delta / 2
        )

    weights, step = prior, np.inf
    while np.abs(step).max() > 1e-6:
        probs = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        gradient = features.T @ (doc_counts * probs - toxic_counts) + precision @ (
            weights - prior
        )
        step = np.linalg.solve(
            features.T * (doc_counts * probs * (1 - probs)) @ features + precision,
            gradient,
        )
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
    return ToxicityModel(
        model.learned, dict(zip(names, weights.tolist())), float(weights[-1])
    )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit the grammar on a random sample of at most `max_examples` rows of `labels` (`doc_id`, `toxic`).

    At most `max_terms` candidate insults are considered. Null labels and texts are ignored, identical texts are
    deduplicated, and conflicting labels resolve to toxic. Returns the built-in grammar if there are no labels.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").selectExpr(
        "doc_id", "boolean(toxic) AS toxic"
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "toxic").limit(
        max_examples
    )
    texts = (
        docs.filter("text IS NOT NULL")
        .select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    with scratch(docs.sparkSession) as stage:
        sample = stage(
            texts.groupBy(*named_columns(text="make_valid_utf8(text)")).agg(
                *named_columns(toxic="max(toxic)")
            )
        )
        return _fit_weights(sample, ToxicityModel(_learn_terms(sample, max_terms)))
