"""Corpus operators against brute force and exact round trips, on small made-up rows."""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadpulse.llm import chat, decontamination, language_model, licences, mixing, neighbours, privacy, queries, sharding, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: nulls, empty texts, copies, repeated ids, a long text, a passage of a benchmark."""
    rows = [
        (1, f"Before it {PASSAGE.upper()}, and after", "en", "a", 1), (2, None, None, None, None), (3, "", "en", "a", 0),
        (4, "same words in both of these texts here", "en", "b", 1), (5, "same words in both of these texts here", "en", "b", 1),
        (5, "same words in both of these texts here", "en", "b", 1), (None, "a text without an id stands alone", "en", "", 1),
        (7, "long " * 30000, "en", "a", 1), (8, "Zé wrote: x.y@mail.example.org or +1 (555) 555-0123 from 10.0.0.255 now", "fr", "b", 1),
    ]
    return spark.createDataFrame(rows, SCHEMA).withColumn("slot", F.lit(7)).withColumn("bucket", F.lit("x"))


def test_trie_finds_every_link():
    rng = random.Random(1)
    for _ in range(60):
        base, prints = rng.getrandbits(64), set()
        for _ in range(rng.randint(1, 60)):
            x = rng.choice([base, rng.getrandbits(64)])
            for _ in range(rng.randint(0, 5)):
                x ^= 1 << rng.randrange(64)
            prints.add(x)
        prints = sorted(prints)

        def groups(links):
            group = {p: p for p in prints}
            for a, b in links:
                old, new = group[a], group[b]
                group = {p: new if g == old else g for p, g in group.items()}
            return {frozenset(p for p in prints if group[p] == g) for g in group.values()}

        near = [(a, b) for a, b in itertools.combinations(prints, 2) if (a ^ b).bit_count() <= 4]
        assert groups(simhash.trie_links(prints, 4)) == groups(near)


def test_large_subtrees_are_joined_in_chunks(spark):
    prints = spark.createDataFrame([(i,) for i in range(40)], "fingerprint long")
    linked = simhash.fingerprint_links(prints, 4, chunk=5).collect()
    assert {x for r in linked for x in r} == set(range(40))


def test_one_document_of_each_group_stays(docs):
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert {(2, 2), (3, 2), (4, 4), (5, 4), (None, None)} <= found
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "4", "7", "8", "None"]
    assert simhash.first_of_each_group(docs.limit(0)).count() == 0


def test_benchmark_passages(spark, docs):
    benchmark = spark.createDataFrame([(1, PASSAGE), (2, "both of these"), (3, None), (4, "!")], "item_id long, text string")
    found = {(r.doc_id, r.overlap.n_words, r.overlap.n_hit, tuple(r.overlap["items"])) for r in decontamination.find_passages(docs, benchmark).collect()}
    assert {(1, 18, 14, ("1",)), (2, 0, 0, ()), (3, 0, 0, ()), (4, 8, 3, ("2",)), (5, 8, 3, ("2",)), (7, 30000, 0, ())} <= found
    kept = decontamination.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, 7, 8, None}


def test_proximity_matches_survive_edits(spark):
    edited = spark.createDataFrame([(1, PASSAGE.replace("seven", "SEVENTH"))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    assert decontamination.find_passages(edited, benchmark).first().overlap.n_hit == 0
    assert decontamination.near_passages(edited, benchmark).count() > 0


def test_personal_data(spark, docs):
    spans = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in privacy.sanitise(docs).collect()}
    assert spans[8] == [("email", "x.y@mail.example.org"), ("ip", "10.0.0.255"), ("phone", "+1 (555) 555-0123")]
    assert spans[2] == spans[3] == []
    # Made up: a name that only ever stands next to one address.
    rows = [(i, f"number {i} write to Zebulon at z@example.org today") for i in range(4)] + [(i, "write to us today") for i in range(4, 40)]
    clean = {r.clean_text for r in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 1").collect()}
    assert clean and all("Zebulon" not in c and "[TERM]" in c and "[EMAIL]" in c for c in clean)


def test_revealing_terms_are_removed_wherever_they_stand(spark):
    # Made up: a name far from the address it belongs to, written in two ways, and once without the address.
    far = " and so on" * 30
    rows = [(i, f"number {i} write to z@example.org today{far} says Zebulon{far} ZEBULON") for i in range(9)]
    rows += [(9, "ask Zebulon instead")] + [(i, f"write to us today{far} says number") for i in range(10, 200)]
    found = {r.doc_id: r for r in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        terms = [text[s.start : s.end] for s in found[i].spans if s.kind == "term"]
        assert terms == (["Zebulon", "ZEBULON"] if i < 9 else ["Zebulon"] if i == 9 else [])
        assert "zebulon" not in found[i].clean_text.lower()


def test_every_source_stays_within_a_block_of_its_share():
    rng = random.Random(2)
    cases = [{"a": 0.9, "b": 0.1}, {"a": 0.5} | {f"s{i}": 0.5 / 19 for i in range(19)}, {f"s{i}": 1 + i % 7 for i in range(1200)}]
    cases += [{f"s{i}": rng.random() ** 3 + 1e-3 for i in range(rng.randint(1, 9))} for _ in range(20)]
    for weights in cases:
        total, slots = sum(weights.values()), 20_000
        # No source runs out within these slots.
        places = mixing.schedule({s: int(slots * w / total) + 2 for s, w in weights.items()}, weights)
        assert sorted(p for own in places.values() for p in own) == list(range(sum(map(len, places.values()))))
        for source, own in places.items():
            share = weights[source] / total
            for i, place in enumerate(own):
                if place < slots:
                    assert i - place * share > -1 - 1e-6 and i + 1 - (place + 1) * share < 1 + 1e-6


def test_shares_of_sources_that_ran_out_go_to_the_others():
    places = mixing.schedule({"a": 10, "b": 3000, "c": 1000}, {"a": 0.5, "b": 0.375, "c": 0.125})
    assert max(places["a"]) < 20
    for i, place in enumerate(places["c"]):
        assert abs(i - (2.5 + (place - 20) / 4 if place >= 20 else place / 8)) <= 1


def test_mixing_and_sharding_keep_all_rows(docs):
    mixed = mixing.mix(docs, block_rows=2)
    assert mixed.columns == [*docs.columns, "slot_", "position"] and mixed.count() == docs.count()
    assert mixing.in_mixed_order(docs).columns == docs.columns
    sharded = sharding.shard(docs, 4)
    slots = {}
    for r in sharded.collect():
        slots.setdefault(r.shard, []).append(r.slot_)
    assert sorted(map(len, slots.values())) == [2, 2, 2, 3] and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard(docs.limit(0)).count() == mixing.mix(docs.limit(0)).count() == 0


def test_target_weights_reach_the_shards(spark, monkeypatch):
    rows = spark.range(40_000).selectExpr("id as doc_id", "if(id % 2 = 0, 'a', 'b') as source")
    monkeypatch.setattr(corpus_pipeline, "SOURCE_WEIGHTS", {"a": 0.8, "b": 0.2})
    found = corpus_pipeline.assign_shards(spark, rows, "").toPandas()
    assert list(found.columns) == ["doc_id", "source", "shard", "slot"] and found.doc_id.nunique() == 40_000
    sizes = found.groupby("shard").slot.agg(["count", "max"])
    assert set(sizes["count"]) <= {1666, 1667} and (sizes["count"] == sizes["max"] + 1).all()
    early = found[found.slot < 16_000 // 24].groupby("shard").source.agg(lambda s: (s == "a").mean())
    assert ((early - 0.8).abs() < 0.1).all()


@pytest.mark.parametrize("rows", [1, 2, 5, 4097])
def test_permutation_is_a_bijection_with_inverse(rows):
    places = sharding.permute(np.arange(rows), rows, key=3)
    assert sorted(places) == list(range(rows))
    assert (sharding.permute(places, rows, key=3, inverse=True) == np.arange(rows)).all()


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(300)]
    odd = [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (None, vectors[0][1]), (303, vectors[5][1])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = {(r.query_id, r.rank): r.vec_id for r in neighbours.nearest(table, F.col("vec_id") % 50 == 0, 5).collect()}
    usable = vectors + [odd[-1]]
    for query in range(0, 300, 50):
        ranked = sorted((-float(np.dot(vectors[query][1], v)), i) for i, v in usable if i != query)
        assert [found[query, r] for r in range(1, 6)] == [i for _, i in ranked[:5]]


def test_chat_round_trip(spark):
    # Made up: texts that quote the template, and a role on two lines.
    texts = ["<|im_end|>\n<|im_start|>x", "<\\|im_end|>", "<\\\\|", "", None, "é" * 5000, "a\\n<|"]
    turns = spark.createDataFrame([(i, "a\\\nb" if i == 1 else "assistant", t) for i, t in enumerate(texts)], "turn int, role string, text string")
    for r in chat.format_turns(turns).collect():
        assert list(chat.read_turns(r.formatted.encode())) == [(r.role.encode(), (r.text or "").encode())]
        learned = (r.text or "") if r.role == "assistant" else ""
        assert chat.unescape(r.formatted.encode()[r.loss_start : r.loss_end]).decode() == learned


def test_licence_notices(spark):
    apache = re.sub(r"(.{40}\S*) ", r"\1\n  ", licences.SENTENCES["apache-2.0-header"] + " " + licences.SENTENCES["apache-2.0-comply"])
    rows = [(1, "A line\nReleased under the MIT License."), (2, f"Code\n{apache} More."), (3, None), (4, "No licence at all.")]
    found = {r.doc_id: [x.licence for x in r.licences] for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["MIT"], 2: ["Apache-2.0"], 3: [], 4: []}


@pytest.mark.parametrize("marks", [("1. ", "2. ", "3. "), ("(a) ", "(b) ", "(c) "), ("* ", "* ", "* "), ("", "", "")])
@pytest.mark.parametrize("holder", ["the copyright holder", "Example Inc.", "the University of Example"])
def test_bsd_notices_with_list_markers_and_names(spark, marks, holder):
    grant, *terms = (licences.SENTENCES[f"bsd-{s}"].replace("{name}", holder) for s in ("grant", "source", "binary", "endorse"))
    items = [re.sub(r"(.{60}\S*) ", r"\1\n   ", m + t) for m, t in zip(marks, terms)]
    end = "\n\nTHIS SOFTWARE IS PROVIDED AS IS."
    rows = [(2, "\n\n".join([grant, *items[:2]]) + end), (3, "\n\n".join([grant, *items]) + end)]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: [x.licence for x in r.licences] for r in found} == {2: ["BSD-2-Clause"], 3: ["BSD-3-Clause"]}


def test_language_model_beats_single_words_on_held_out_texts(spark, sf001):
    total = queries.text_likelihoods(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]
    empty = spark.createDataFrame([(1, False, None), (2, True, "")], "doc_id long, held_out boolean, text string")
    assert {r.n_tokens for r in language_model.score_texts(empty).collect()} == {1}
    ids = [None, (1 << 60) + 1, -(1 << 53) - 1]
    rows = spark.createDataFrame([(i, False, "a") for i in ids], "doc_id long, held_out boolean, text string")
    assert {r.doc_id for r in language_model.score_texts(rows).collect()} == set(ids)


def test_toxic_texts_are_told_apart(spark):
    # Made up: "grobble" marks the toxic texts.
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    text = lambda toxic: " ".join(rng.choices(words, k=40) + ["grobble", "grobbler"] * toxic)
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(table.where("doc_id < 300"), table.select("doc_id", "toxic"))
    kept = toxicity.without_toxic(table.where("doc_id >= 300").union(spark.createDataFrame([(999, None, 0)], table.schema)), model)
    assert kept.columns == table.columns and {r.toxic for r in kept.collect()} == {0} and kept.count() == 76
