"""Tests for the toxicity grammar and supervised training. All abusive sentences are synthetic."""

import random
import zlib

import pytest

from latelane.llm import queries, toxicity
from latelane.llm.transducers import Arc, Transducer
from tests.llm.support import documents, random_text, table
from tests.support import assert_rows, read_rows, sample_folder

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def grammar():
    return toxicity.ToxicityModel()


def is_toxic(model, text):
    return model.probability(model.clauses(text)) >= toxicity.THRESHOLD


def test_composition_selects_max_weight_path_accepted_by_both_transducers():
    x_or_y = Transducer.explore(
        "a",
        0,
        lambda state, _: [Arc("x", state, ("heavy",)), Arc("y", state, ("light",))],
    )
    even_x = Transducer.explore(
        "xy",
        0,
        lambda odd, symbol: [Arc(symbol, odd ^ (symbol == "x"))],
        lambda odd: not odd,
    )
    weight, features = x_or_y.compose(even_x).best_path(
        "aaa", {"heavy": 5.0, "light": 1.0}
    )
    assert (weight, sorted(features)) == (11, ["heavy", "heavy", "light"])


@pytest.mark.parametrize(
    ("text", "toxic"),
    [
        ("You are an IDIOT.", True),
        ("What a loser you are!", True),
        ("Du bist ein Trottel.", True),
        ("I’ll strangle you.", True),
        ("I said you are a moron.", True),
        ("You are not an idiot, but you are a clown.", True),
        ("No, you idiot.", True),
        ('He wrote "hello". You are scum.', True),
        ("You are not an idiot.", False),
        ("I will never kill you.", False),
        ("She said that you are an idiot.", False),
        ('The note read "Go home. You are scum".', False),
        ("You can kill the process. We will shoot the scene tomorrow.", False),
        ("Take out the trash. You look tired.", False),
        ("Are you reading about the oxymoron?", False),
    ],
)
def test_classifies_by_clause_context_not_keywords(grammar, text, toxic):
    assert is_toxic(grammar, text) == toxic


def test_handles_edge_case_rows(spark, grammar):
    long_text = f"{random_text(random.Random(1), 300_000)} you idiot"
    clean = [(1, None), (2, ""), (None, "fine"), (3, "fine"), (3, "fine")]
    docs = documents(spark, [*clean, (4, long_text)], clashing="score clauses")
    scored = grammar.score(docs).collect()
    assert [row.score > 0.5 for row in scored] == [False] * 5 + [True] and len(
        {row.score for row in scored}
    ) == 2
    assert scored[-1].clauses[0].patterns == ["insult", "aimed insult"]
    assert_rows(
        grammar.keep_clean(docs).collect(), [(*row, "other", "other") for row in clean]
    )
    assert grammar.score(documents(spark, [])).collect() == []


def test_fit_learns_stem_without_overfitting_to_duplicated_text(spark):
    rng = random.Random(2)

    def make_toxic_phrase():
        return " ".join(f"quox{suffix}" for suffix in rng.sample("abcdefghij", 3))

    duplicated_text = f"wyvern yonder {make_toxic_phrase()}"
    texts = [f"{random_text(rng, 30)} {make_toxic_phrase()}" for _ in range(30)] + [
        f"{duplicated_text} {i}" for i in range(40)
    ]
    texts += [random_text(rng, 30) for _ in range(300)] + [None, "zyzzy zyzzy"]
    labels = [(i, int(i < 70)) for i in range(370)] + [
        (370, 1),
        (371, None),
        (None, 1),
        (0, 0),
    ]
    model = toxicity.fit(
        documents(spark, enumerate(texts), clashing="toxic"),
        table(spark, labels, LABELS_SCHEMA, "text"),
    )
    assert model.learned == ("quox*",)
    assert is_toxic(model, "Such a quoxy quoxz.") and not is_toxic(
        model, "wyvern yonder"
    )
    assert is_toxic(model, "You are an idiot.") and not is_toxic(
        model, "You are not a quoxy."
    )


def test_held_out_precision_and_recall_on_sample(spark):
    folder = sample_folder("sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(folder, "labels")}
    rows = queries.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    pairs = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        pairs.count(pair) for pair in [(1, 1), (0, 1), (1, 0)]
    )
    assert true_pos > 0.9 * (true_pos + false_neg) and true_pos > 0.95 * (
        true_pos + false_pos
    )
