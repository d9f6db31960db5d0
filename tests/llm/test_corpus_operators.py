"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, credentials among them, are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sightrank.llm import mixing as M
from sightrank.llm import near_duplicates as N
from sightrank.llm.embedding_dedup import near_duplicate_vectors
from sightrank.llm.fingerprints import fingerprint, likeness, with_next
from sightrank.llm.language_id import identify_languages
from sightrank.llm.line_dedup import drop_repeated_lines
from sightrank.llm.mixing import mix
from sightrank.llm.packing import WordEncoder, pack, plan_slots, token_pieces
from sightrank.llm.resharding import reshard, rewrite_shards, transfers
from sightrank.llm.secret_scan import described, find_secrets, labelled_by_format
from sightrank.llm.toxicity import labelled_texts, score_toxicity
from sightrank.llm.toxicity import train as train_toxicity

ODD = [(None, None), (0, ""), (1, None), (2, " \n\t "), (3, "one"), (3, "one"), (4, "a " * 30_000), (5, "é日本 ½\x00")]
OPERATORS = {
    "languages": lambda d: identify_languages(d, d),
    "lines": drop_repeated_lines,
    "near duplicates": N.near_duplicates,
    "mix": mix,
    "shards": lambda d: reshard(d, 3, 5, 50),
    "toxicity": lambda d: score_toxicity(d, d.selectExpr("doc_id", "CAST(NULL AS INT) AS toxic")),
    "next": lambda d: with_next(d, ["text"]),
    "packing": lambda d: pack(token_pieces(d, _tokenizer(), 64), 64),
}


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _words(rng: random.Random, count: int, letters: str = "abcdefgh") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(count)]


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(documents, name):
    rows = OPERATORS[name](documents(ODD)).collect()
    if name != "packing":
        assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in ODD)
    assert OPERATORS[name](documents([])).collect() == []


def test_secrets_in_odd_rows(documents):
    assert find_secrets(documents(ODD)).collect() == []
    assert find_secrets(documents([])).collect() == []


def test_word_by_word_ids_equal_those_of_whole_texts():
    encoder = WordEncoder(open(_tokenizer(), encoding="utf-8").read())
    texts = ["Don't stop. I'll x's.. '' ΑΣ. ÉCOLE! ñandú, straße (a_b) 12,3%", "", "a\tb c\r\n\nd", "'s 'll. é."]
    for text in texts:
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.ids(["first text", text])[1], "<u4").tolist() == whole


def test_packing_keeps_every_token(documents):
    rng = random.Random(1)
    texts = {i: " ".join(_words(rng, rng.randint(0, 60))) for i in range(80)}
    rows = pack(token_pieces(documents(list(texts.items())), _tokenizer(), 32), 32).collect()
    encoder = WordEncoder(open(_tokenizer(), encoding="utf-8").read())
    for i, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert b"".join(bytes(r.ids) for r in pieces) == encoder.ids([text])[0] + bytes(4)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 32


def test_plan_equals_best_fit_one_by_one():
    rng = random.Random(2)
    for _ in range(30):
        lengths = sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 60))), reverse=True)
        free: list[int] = []
        for length in lengths:
            fits = [(space, i) for i, space in enumerate(free) if space >= length]
            if fits:
                free[min(fits)[1]] -= length
            else:
                free.append(20 - length)
        slots = plan_slots(Counter(lengths), 20)
        assert sum(s.count for s in slots) == len(lengths)
        assert max(s.sequence + -(-s.count // s.per_sequence) for s in slots) == len(free)


def test_languages_of_held_out_texts(documents):
    rng = random.Random(3)
    alphabets = {"aa": "abcdef", "bb": "defghi", "cc": "ghijab"}
    rows = [(i, " ".join(_words(rng, 30, alphabets[x])), x) for i, x in enumerate(rng.choices(list(alphabets), k=300))]
    learned = documents([(*r, None) for r in rows[:200]])
    found = {r.doc_id: (r.lang_pred, r.lang_score) for r in identify_languages(documents([r[:2] for r in rows]), learned).collect()}
    assert sum(found[i][0] == lang for i, _, lang in rows[200:]) >= 97
    assert all(0 <= score <= 1 for _, score in found.values())


def test_number_signs_have_no_language(documents):
    learned = documents([(0, "some words", "en", None), (1, "½ ² ⅷ", "xx", None), (2, "andere Worte", "de", None)])
    found = identify_languages(documents([(0, "½ ½ ²"), (1, "12 _"), (2, "ª"), (3, "words")]), learned)
    assert [r.lang_pred == "und" for r in found.orderBy("doc_id").collect()] == [True, True, False, False]
    assert found.where("lang_pred = 'xx'").isEmpty()


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(4)
    rows = []
    for i in range(500):
        words = _words(rng, 40)
        if i % 4 == 0:
            words[rng.randrange(40)] = rng.choice(["Zork!", "zyx,"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.toxicity for r in score_toxicity(table, table.where("doc_id < 400")).collect()}
    assert sum((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[400:]) >= 97


def test_copies_of_a_text_do_not_outweigh_the_training_sample(spark):
    rng = random.Random(11)
    rows = [(" ".join(_words(rng, 20) + ["zork"] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(150)]
    tables = (
        spark.createDataFrame([(i, *r) for i, r in enumerate(x)], "doc_id long, text string, toxic int")
        for x in (rows, rows + rows[:1] * 75)
    )
    once, often = (train_toxicity(table, table) for table in tables)
    assert len(once.features) and once.features.tolist() == often.features.tolist()
    assert (once.weights.tolist(), once.bias) == (often.weights.tolist(), often.bias)


def test_no_text_moves_to_meet_its_label(spark):
    table = spark.createDataFrame([(1, "a", 1)], "doc_id long, text string, toxic int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = labelled_texts(table, table)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        )
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert len(moved) >= 2 and not any(re.search(r"\btext#", columns) for columns in moved)


def _groups(links, ids):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_near_duplicates_equal_brute_force(documents, monkeypatch):
    monkeypatch.setattr(N, "TILE", 7)  # so that this small table needs several tiles
    rng = random.Random(5)
    texts = {}
    for i in range(160):
        words = texts[rng.randrange(max(i, 1))].split() if i and rng.random() < 0.7 else _words(rng, 120)
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "new" + str(rng.random())[2:8]
        texts[i] = " ".join(words)
    runs = {i: Counter(zip(*(t.split()[k:] for k in range(5)))) for i, t in texts.items()}
    links = []
    for i in texts:
        for j in range(i):
            shared = (runs[i] & runs[j]).total()
            if shared >= 0.8 * (runs[i].total() + runs[j].total() - shared):
                links.append((i, j))
    found = {r.doc_id: r.class_id for r in N.near_duplicates(documents(list(texts.items()))).collect()}
    assert found == _groups(links, texts)


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((300, 40))
    vectors[100:200] = vectors[rng.integers(0, 100, 100)] + 0.2 * rng.standard_normal((100, 40))
    vectors[200:220] = vectors[0]
    odd = [None, [], [0.0] * 40, [float("nan")] * 40, [None] * 40, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    groups = _groups(np.argwhere(close).tolist(), range(300))
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(found) == len(rows)
    for i in range(300):
        assert (found[i].n_links, found[i].component_id) == (close[i].sum(), groups[i])
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))


def test_lines_equal_brute_force(documents):
    rng = random.Random(7)
    texts = {i: "\n".join(rng.choices("abcd", k=rng.randint(1, 12))) for i in range(60)}
    first: dict[tuple, tuple] = {}
    for i, text in texts.items():
        lines = text.split("\n")
        for at in range(len(lines) - 2):
            first.setdefault(tuple(lines[at : at + 3]), (i, at))
    expected = {}
    for i, text in texts.items():
        lines = text.split("\n")
        gone = set()
        for at in range(len(lines) - 2):
            doc, start = first[tuple(lines[at : at + 3])]
            if (doc, start) != (i, at):
                gone |= set(range(max(at, start + 3) if doc == i else at, at + 3))
        expected[i] = "\n".join(x for at, x in enumerate(lines) if at not in gone)
    found = {r.doc_id: r.text for r in drop_repeated_lines(documents(list(texts.items())), 0).collect()}
    assert found == expected


def test_repeated_sentences_inside_longer_lines(documents):
    passage = "The first one ends here. Does the second? It does!"
    texts = {
        0: f"Opening words. {passage} Closing words.",
        1: f"| menu | Other words. {passage} More of them.\nLast line",
        2: "Own start. The first one ends here.\nDoes the second?  It does!\nOwn end.\n",
        3: f"Before. {passage}",
        4: f"No sentence end {passage}",
    }
    found = {r.doc_id: (r.text, r.lines_removed) for r in drop_repeated_lines(documents(list(texts.items()))).collect()}
    assert found == {
        0: (texts[0], 0),
        1: ("| menu | Other words. More of them.\nLast line", 3),
        2: ("Own start.\nOwn end.\n", 3),
        3: ("Before.", 3),
        4: (texts[4], 0),
    }


def test_headings_and_short_answers_stay(documents):
    shared = "Yes. No. Yes."
    texts = {i: f"Summary\n\n\nThis is text number {i}, which no other has. {shared}" for i in range(3)}
    apart = ["One line of the passage", "  with an indent", "and its last line"]
    texts |= {i: f"Start {i}\n\n" + "\n \n".join(apart) + "\n\n  End" for i in (5, 6)}
    found = {r.doc_id: r.text for r in drop_repeated_lines(documents(list(texts.items()))).collect()}
    assert found == texts | {6: "Start 6\n\n  End"}


def test_mix_meets_targets(documents):
    rng = random.Random(8)
    rows = [(i, " ".join("w" * rng.randint(1, 40)), None, rng.choice(["a", "b", "c", None])) for i in range(400)]
    found = mix(documents(rows)).collect()
    taken, sizes, targets = Counter(), Counter(), {}
    for r in found:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
        sizes[r.source] += r.size
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert target <= 2 * sizes[source] + 1e-6
        assert abs(taken[source] - target) <= 5


def test_newton_steps_find_the_rates_of_unequal_priors(spark, documents, monkeypatch):
    rng = random.Random(13)
    rows = [(i, " ".join("w" * rng.randint(1, 40)), None, "abc"[i % 3]) for i in range(600)]
    priors = {i: rng.choice([0.2, 1.0, 3.0]) for i, *_ in rows}
    prior = spark.createDataFrame(list(priors.items()), "doc_id long, prior double")
    steps = []
    write = M.staged
    monkeypatch.setattr(M, "staged", lambda df, purpose: steps.append(purpose) or write(df, purpose))
    found = M.mix(documents(rows).join(prior, "doc_id")).collect()
    assert 2 <= steps.count("mixing-duals") - 1 < 12
    for source in "abc":
        mine = [r for r in found if r.source == source]
        low, high = -20.0, 20.0
        for _ in range(80):  # the dual by bisection
            dual = (low + high) / 2
            rates = {r.doc_id: min(2.0, priors[r.doc_id] * float(np.exp(dual))) for r in mine}
            low, high = (dual, high) if sum(r.size * rates[r.doc_id] for r in mine) < mine[0].target else (low, dual)
        assert abs(sum(r.size * r.copies for r in mine) - mine[0].target) <= 20
        off = [r for r in mine if not np.floor(rates[r.doc_id] + 1e-4) <= r.copies <= np.ceil(rates[r.doc_id] - 1e-4)]
        assert len(off) <= 1  # one document may settle what rounding leaves


def test_shards_are_even_and_move_the_fewest_bytes(documents):
    out, into = transfers({0: 90, 1: 10, 2: 20}, {0: 40, 1: 40, 2: 40})
    assert out == {0: 50, 1: 0, 2: 0} and into == {0: 0, 1: 30, 2: 20}
    rows = [(i, f"text {i % 900} " + "x" * (i % 50)) for i in range(2000)]
    found = reshard(documents(rows), 3, 5).collect()
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[r.text_crc32].add(r.shard)
        assert r.text_crc32 == zlib.crc32(dict(rows)[r.doc_id].encode())
    assert max(sizes.values()) <= 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(shards) == 1 for shards in homes.values())


def test_rewritten_shards_hold_every_row_that_moved(spark, documents, tmp_path):
    texts = {i: f"text {i} " + "x" * (i % 50) for i in range(400)}
    docs = documents(list(texts.items())).withColumn("block", F.lit("kept")).withColumn("shard", F.lit("old"))
    rows = {r.doc_id: r for r in reshard(docs, 3, 5, path=f"{tmp_path}/shards").collect()}
    touched = {x for r in rows.values() if r.shard != r.old_shard for x in (r.shard, r.old_shard)}
    written = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert sorted(r.doc_id for r in written) == sorted(i for i, r in rows.items() if r.shard in touched)
    assert all((r.text, r.shard, r.block) == (texts[r.doc_id], rows[r.doc_id].shard, "kept") for r in written)
    assert sorted((r.shard, r.slot) for r in rows.values()) == [
        (shard, slot) for shard, n in sorted(Counter(r.shard for r in rows.values()).items()) for slot in range(n)
    ]


def test_shards_without_moves_keep_their_files(spark, documents, tmp_path):
    docs = documents([(i, f"text {i}") for i in range(300)] + [(None, "text 1"), (5, "text 5"), (1000, None)])
    plan = spark.createDataFrame([(b, b % 3, 1 if b == 0 else b % 3) for b in range(50)], "block int, old_shard int, shard int")
    found = rewrite_shards(docs, plan, f"{tmp_path}/some", blocks=50).collect()
    assert {r.shard for r in found} == {0, 1}
    homes = {r.doc_id: r.old_shard for r in reshard(docs, 3, 3, 50).collect()}
    assert {i for i, shard in homes.items() if shard != 2} == {r.doc_id for r in found}
    alone = reshard(docs, 1, 1, path=f"{tmp_path}/none").collect()
    assert sorted(r.slot for r in alone) == list(range(303))
    assert not [x for x in os.listdir(f"{tmp_path}/none") if x.startswith("shard=")]


def test_fingerprints_follow_the_text(documents):
    rng = random.Random(9)
    texts = {i: " ".join(_words(rng, 300)) for i in range(12)}
    texts[12] = texts[11]
    table = with_next(documents(list(texts.items())).withColumn("print", fingerprint("text")), ["text", "print"], 4)
    rows = {r.doc_id: r for r in table.withColumn("near", likeness("print", "next_print")).collect()}
    for i in texts:
        assert rows[i].next_text == texts[(i + 1) % 13]
        assert rows[i].near == 1 if i == 11 else rows[i].near < 0.3


def test_secrets_and_numbers(documents):
    rng = random.Random(10)
    rows, secrets = [], set()
    for i in range(120):
        key = "".join(rng.choices("0123456789abcdef", k=40))
        number = "".join(rng.choices("0123456789", k=16))
        rows.append((i, f'plain words then token = "{key}" and more' if i % 2 else f"the card is {number} or so"))
        if i % 2:
            secrets.add((i, key))
    assert {(r.doc_id, r.candidate) for r in find_secrets(documents(rows)).collect()} == secrets
    # Made-up credentials that are short, without a digit, or hold other characters.
    named = {
        200: ('password = "Tr0ub4dor&3"', 2, "Tr0ub4dor&3"),
        201: ('then secret = "correcthorsebatterystaple".', 3, "correcthorsebatterystaple"),
        202: ("db:\n  passwd: hunter2, port: 80", 2, "hunter2"),
        203: ('{"token": "one two 0123456789abcdef0123 three"}', 1, "one two 0123456789abcdef0123 three"),
        204: ("see https://example.org/?api_key=Zx9&page=2", 1, "Zx9"),
    }
    rows += [(i, text) for i, (text, *_) in named.items()]
    found = [(r.doc_id, r.word, r.candidate) for r in find_secrets(documents(rows)).collect()]
    assert sorted(x for x in found if x[0] >= 200) == [(i, word, value) for i, (_, word, value) in named.items()]
    assert {(i, value) for i, _, value in found if i < 200} == secrets


def _findings(rng, start, count):
    """Made-up documents that assign credentials, plain words, placeholders and code to credentials' names."""
    words = ["required", "practice", "optional", "expired", "rotated", "missing"]
    holders = ["None", "<your key here>", "os.environ[", "null", "getenv(", "config.token", "xxxxxxxx", "${SECRET}"]
    rows, real = [], set()
    for i in range(start, start + count):
        name = rng.choice(["password", "The secret", "token", "api_key"])
        key = "".join(rng.choices("ABCDEFabcdefghijkmnpqrstuvwxyz0123456789", k=rng.choice([12, 20, 32, 40])))
        value = (key, rng.choice(words), rng.choice(holders))[i % 3]
        quote = rng.choice(['"', "'"]) if " " in value or i % 2 else ""
        rows.append((i, f"It is {' and '.join(rng.sample(words, 3))} here. {name}: {quote}{value}{quote} every day"))
        if value == key:
            real.add((i, key))
    return rows, real


def test_the_forest_sorts_out_held_out_findings(documents):
    rng = random.Random(12)
    learned, _ = _findings(rng, 0, 300)
    others, real = _findings(rng, 1000, 150)
    others += [(2000, "password: required"), (2001, "The secret: practice every day"), (2002, "token = None"),
               (2003, 'api_key = "<your key here>"'), (2004, "password = os.environ['X']")]
    others += [(3000 + i, "what is required needs practice") for i in range(3)]
    found = find_secrets(documents(others), labelled_by_format(described(documents(learned)))).collect()
    reported = {(r.doc_id, r.candidate) for r in found}
    assert len(reported - real) <= 2 and len(real - reported) <= 2
    assert not any(2000 <= r.doc_id < 3000 for r in found)
