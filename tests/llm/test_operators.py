"""Every operator against a brute-force version on small texts, vectors and pages made up here."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matchlytics.llm import components, decontamination, embedding_dedup, huffman, jaccard_join, line_dedup
from matchlytics.llm import lm_scoring, packing, queries, sharding, token_files, token_ids, toxicity, warc
from matchlytics.llm.storage import stored
from matchlytics.llm.token_ids import encoder, tokenizer_path

DOCS = "doc_id long, text string, source string, `rank` int, `key` string, score double, lines_removed int"
VOCABULARY = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "io", "una")]


def invented(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, short, long, empty and missing texts; repeated and missing ids."""
    rng = random.Random(5)
    rows: list[tuple[int | None, str | None]] = []
    for size in (1, 2, 4, 9, 30, 80, 300):
        base = invented(rng, size).split(" ")
        for copy in range(9):
            words = list(base)
            for _ in range(rng.randrange(3) * size // 60 + (copy % 3 == 2)):
                words[rng.randrange(size)] = rng.choice(VOCABULARY)
            rows.append((len(rows), " ".join(words)))
    rows += [(900, None), (901, ""), (902, " \n\t "), (903, "É Ünïcode  text\n\nwith  gaps "), (904, invented(rng, 30_000))]
    return [*rows, (905, "twice here"), (905, "twice here"), (905, "another text"), (None, "no id at all")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"site{n % 7}" if n % 11 else None, n, "k", 0.5, 1) for n, (i, t) in enumerate(texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def rows_of(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def roots(nodes: list, links: list[tuple[int, int]]) -> list[int]:
    """Index of each node's component, by union-find."""
    parent = list(range(len(nodes)))

    def find(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[find(a)] = find(b)
    return [find(i) for i in range(len(nodes))]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


@pytest.mark.parametrize("words, percent, block", [(4, 85, 1024), (5, 80, 4), (1, 50, 3)])
def test_jaccard_components(docs, monkeypatch, words, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    rows, sets = texts(), []
    for _, text in rows:
        split = (text or "").lower().split()
        sets.append({tuple(split[i : i + words]) for i in range(max(1, len(split) - words + 1))} if split else set())
    links = [
        (i, j) for i, j in combinations(range(len(rows)), 2)
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    root = roots(rows, links)
    first = {}
    for (doc_id, _), r in zip(rows, root):
        if doc_id is not None:
            first[r] = min(first.get(r, doc_id), doc_id)
    want = sorted(((d, len(s), first.get(r)) for (d, _), s, r in zip(rows, sets, root)), key=repr)
    assert rows_of(jaccard_join.jaccard_components(docs, words, percent), "doc_id", "n_shingles", "component_id") == want
    assert len(links) > 50


def test_bands_hold_every_pair_that_may_link():
    for percent in (50, 80, 85, 95):
        bands = jaccard_join.size_bands(percent, 500)
        for small in range(1, 400):
            for large in range(small, min(500, 100 * small // percent) + 1):
                common = -(-percent * (small + large) // (100 + percent))
                differ = small + large - 2 * common
                if common <= small and differ:
                    assert any(b.low <= small and large <= b.high and differ + b.spare < b.parts for b in bands)


def test_contamination(spark, docs):
    held = texts()
    items = [(1, held[50][1]), (10, "twice"), (2, "Twice HERE"), (3, None), (4, ""), (None, "another text"), (1, held[50][1])]
    items += [(5, " ".join(held[-5][1].split()[20:45])), (6, "never seen anywhere"), (10, "twice")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    lower = str.maketrans(decontamination.UPPER, decontamination.LOWER)

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))

    windows: dict[tuple, set] = {}
    for item, text in items:
        for i in range(max(1, len(split(text)) - 9)) if split(text) else ():
            windows.setdefault(tuple(split(text)[i : i + 10]), set()).add(item)
    want = []
    for doc_id, text in held:
        all_words, hit, found = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(all_words) - size + 1):
                if owners := windows.get(tuple(all_words[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= owners - {None}
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        want.append((doc_id, len(all_words), len(hit), len(found), digest, bool(hit)))
    got = decontamination.find_contamination(docs, benchmark)
    assert rows_of(got, *got.drop("text_key").columns) == sorted(want, key=repr)
    assert not decontamination.find_contamination(docs, benchmark.limit(0)).where("contaminated").count()


def test_packing_places_every_token_once(docs):
    path = tokenizer_path("byte_bpe_50k.json")
    pieces = stored(packing.pack_documents(docs, path, capacity=64), "packed")
    placed = pieces.toPandas()
    want = []
    for doc_id, text in texts():
        ids = encoder(path)._whole(text or "") + b"\2\0\0\0"
        cuts = [0, *range((len(ids) // 4 - 1) % 64 + 1, len(ids) // 4 + 1, 64)]
        want += [(doc_id, k, a, b - a, tuple(np.frombuffer(ids, "<u4")[a:b].tolist())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    columns = ["doc_id", "piece", "start", "length", "ids"]
    got = [(None if i != i else int(i), *map(int, rest), tuple(ids)) for i, *rest, ids in placed[columns].itertuples(index=False)]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    for _, own in placed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() <= 64
    assert placed.sequence_id.nunique() <= 1.01 * placed.length.sum() / 64 + 1
    sequences = {r.sequence_id: r.ids for r in packing.joined_sequences(pieces).collect()}
    assert len(sequences) == placed.sequence_id.nunique()
    for piece in placed.itertuples():
        assert sequences[piece.sequence_id][piece.offset : piece.offset + piece.length] == list(piece.ids)


def test_packed_query_digests_the_ids(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    want = [(i, zlib.crc32(encoder(tokenizer_path("byte_bpe_50k.json"))._whole(t or "") + b"\2\0\0\0")) for i, t in texts() if len(t or "") < 900]
    got = queries.packed_sequences(spark, str(tmp_path))
    assert got.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert set(want) <= set(map(tuple, got.select("doc_id", "ids_crc32").collect()))


def test_plan_is_best_fit_decreasing():
    rng = random.Random(3)
    for _ in range(50):
        histogram = {rng.randrange(1, 33): rng.randrange(1, 40) for _ in range(rng.randrange(1, 12))}
        free: list[int] = []
        for length in sorted((n for n, many in histogram.items() for _ in range(many)), reverse=True):
            fitting = [i for i, room in enumerate(free) if room >= length]
            if fitting:
                free[min(fitting, key=free.__getitem__)] -= length
            else:
                free.append(32 - length)
        plan = packing.plan_sequences(histogram, 32)
        last = max(r.first_sequence + (n - 1) // r.per_sequence for r, n in run_sizes(plan, histogram))
        assert last + 1 == len(free)


def run_sizes(plan, histogram):
    """Each run with the number of pieces it places."""
    for length, many in histogram.items():
        own = [r for r in plan if r.length == length]
        for run, after in zip(own, [r.first_rank for r in own[1:]] + [many]):
            yield run, after - run.first_rank


def test_token_files_are_read_by_several_tasks(docs, monkeypatch):
    monkeypatch.setattr(token_files, "IDS_PER_BLOCK", 500)
    monkeypatch.setattr(token_files, "BYTES_PER_READ", 4000)
    got = token_files.read_token_files(*token_files.write_token_files(docs, tokenizer_path("word_bpe_49k.json")))
    assert got.withColumn("task", F.spark_partition_id()).select("task").distinct().count() > 3


def test_token_files_round_trip(docs, nothing, monkeypatch):
    monkeypatch.setattr(token_files, "IDS_PER_BLOCK", 500)
    path = tokenizer_path("word_bpe_49k.json")
    got = token_files.read_token_files(*token_files.write_token_files(docs, path)).orderBy("start").collect()
    want = []
    for doc_id, text in texts():
        ids = encoder(path)._whole(text or "") + b"\2\0\0\0"
        want.append((doc_id, len(ids) // 4, zlib.crc32(ids)))
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in got), key=repr) == sorted(want, key=repr)
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:i]) for i in range(len(got))]
    known = [r.doc_id for r in got if r.doc_id is not None]
    assert known == sorted(known) and got[0].doc_id is None
    assert token_files.read_token_files(*token_files.write_token_files(nothing, path)).count() == 0


@pytest.mark.parametrize("bits", [5, 8, 20])
def test_huffman_codes_are_complete_limited_and_exact(bits):
    rng = np.random.default_rng(1)
    counts = np.bincount(np.minimum(rng.geometric(0.3, 3000), 30), minlength=32)
    lengths = huffman.code_lengths(counts, bits)
    assert lengths.max() <= bits and sum(2.0 ** -int(n) for n in lengths if n) == 1
    codec = huffman.Codec(lengths)
    for size in (0, 1, 127, 128, 129, 1000):
        ids = rng.choice(np.flatnonzero(counts), size)
        packed, checkpoints = codec.encode(ids)
        assert (codec.decode(packed, size, checkpoints) == ids).all()


def test_cached_words_give_the_tokenizers_ids():
    rng = random.Random(2)
    odd = ["", "  a", "a \n b", "x   y", "don't 's I'LL", "<|endoftext|> hi", "\x1cab\x1d c", "tab\tx \t y", "ÀÉß.,; a…b"]
    odd += ["".join(rng.choice("ab 'é\n\t.1 ßÉ") for _ in range(12)) for _ in range(500)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encode = encoder(tokenizer_path(name))
        assert [t for t in odd if encode.encode(t) != encode._whole(t)] == []


def test_words_are_kept_without_the_marks_around_them():
    alphabet = "ab 'é\n\t.,1 ßÉ\x1c\x85\xa0\u0338\u0301ж漢²ª<"
    rng = random.Random(4)
    odd = ["".join(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(5000)]
    marked = " ".join(f"word{a}{b} word\nword" for a in ".,;:!?" for b in "-)]}*$")
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encode = token_ids.TextEncoder(tokenizer_path(name))
        assert encode.encode(marked) == encode._whole(marked)
        assert sum("word" in piece for piece in encode.later) <= 2  # with a blank and without
        unspaced = "漢字" * 500
        assert encode.encode(unspaced) == encode._whole(unspaced) and unspaced not in encode.later
        assert [t for t in odd if encode.encode(t) != encode._whole(t)] == []


def test_a_full_cache_keeps_the_words_in_use(monkeypatch):
    monkeypatch.setattr(token_ids, "CACHED_WORDS", 20)
    encode = token_ids.TextEncoder(tokenizer_path("byte_bpe_50k.json"))
    asked, piece = [], encode.later.piece
    encode.later.piece = lambda word: asked.append(word) or piece(word)
    letters = "abcdefghijklmnopqrstuvwxyz"
    text = "x" + "".join(f" the {a}{b}.\nSo" for a in letters for b in letters)
    assert encode.encode(text) == encode._whole(text)
    assert asked.count(" the") == 1 and len(asked) > 600
    assert len(encode.later) <= 20 and len(encode.later.older) <= 20


def test_archive_round_trip_and_look_up(spark):
    rows = [(3, "http://a.example/x", "same"), (1, "http://b.a.example/", "same"), (2, None, None), (5, "not a [url", "")]
    rows += [(4, "http://a.example/x", "WARC/1.1\r\n\r\n é"), (4, "http://a.example/x", "WARC/1.1\r\n\r\n é"), (-6, "x", "neg")]
    archive = warc.write_archive(spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, offset int"))
    want = []
    for page, _, html in rows:
        payload = (html or "").encode()
        first = min(p for p, _, h in rows if (h or "").encode() == payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        kind, other = ("response", None) if first == page else ("revisit", first)
        want.append((page, kind, len(payload), digest, other))
    columns = ("page_id", "record_type", "payload_bytes", "payload_digest", "refers_to")
    assert rows_of(warc.read_archive(archive), *columns) == sorted(want, key=repr)
    found = warc.find_captures(archive, "http://a.example/x")
    assert sorted((c["page_id"], c["payload"]) for c in found if c["payload"]) == [(4, "WARC/1.1\r\n\r\n é".encode())] * 2
    assert warc.find_captures(archive, "http://nowhere.example/") == []
    assert warc.read_archive(warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0


def test_shards_are_even_and_rebalancing_moves_little(docs, nothing):
    placed, current = sharding.shard_documents(docs.where("doc_id < 900"), shards=3, slots=64)
    rows = placed.collect()
    loads = [sum(r["size"] for r in rows if r.shard == s) for s in range(3)]
    assert len(rows) == 63 and max(loads) - min(loads) < max(r["size"] for r in rows)
    for shard in range(3):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    sizes = {(i, 0): 10 + i % 3 for i in range(1000)}
    owners = sharding.assign(sizes, 10)
    grown = sharding.rebalance(sizes, owners, 11)
    moved = sum(grown[p] != owners[p] for p in sizes)
    loads = [sum(sizes[p] for p in sizes if grown[p] == s) for s in range(11)]
    assert moved < 150 and max(loads) < 1.03 * sum(loads) / 11
    assert {r.version for r in sharding.slot_map(placed.drop("part", "shard", "slot"), 4, current).collect()} == {2}
    assert sharding.shard_documents(nothing)[0].count() == 0


def test_shards_hold_the_documents_themselves(docs, tmp_path):
    placed, current = sharding.shard_documents(docs.withColumnRenamed("rank", "shard"), shards=3, slots=64)
    placed.write.partitionBy("shard").parquet(str(tmp_path / "shards"))
    written = docs.sparkSession.read.parquet(str(tmp_path / "shards"))
    columns = ("doc_id", "text", "source", "key", "score", "lines_removed")
    assert rows_of(written, *columns) == rows_of(docs, *columns)
    owners = {(r.slot, r.part): r.shard for r in current.collect()}
    assert all(owners[r.virtual_slot, r.part] == r.shard for r in written.collect())


def test_shared_lines_stay_in_the_first_document_only(spark, nothing):
    rows = [(i, f"own line {i}\n  Shared footer \n\nless shared" if i < 3 else f"own line {i}\nShared footer", f"s{i % 6}") for i in range(12)]
    rows += [(20, None, "s1"), (21, "", None), (22, "Shared footer", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.remove_widespread_lines(frame, min_sites=5).collect()}
    assert got[0] == (rows[0][1], 0) and got[1] == ("own line 1\n\nless shared", 1) and got[5] == ("own line 5", 1)
    assert got[20] == (None, 0) and got[21] == ("", 0) and got[22] == ("", 1)
    assert line_dedup.remove_widespread_lines(nothing).count() == 0


def test_copies_stay_whole_where_asked(spark):
    """Texts made up here: six near copies of four lines, and six texts with a shared footer."""
    body = [f"line {i} of a text that was copied" for i in range(3)]
    rows = [(i, "\n".join([*body, f"edited {i}"]), f"s{i}") for i in range(6)]
    rows += [(10 + i, f"own words {i}\nthe footer of every site, long as it is", f"s{i}") for i in range(6)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.remove_widespread_lines(frame, most_shared=0.5).collect()}
    assert all(got[i] == text for i, text, _ in rows[:7]) and all(got[10 + i] == f"own words {i}" for i in range(1, 6))
    assert line_dedup.remove_widespread_lines(frame).where("text = 'edited 3'").count() == 1


def test_embeddings_link_like_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((60, 16))
    vectors = np.concatenate([centres + rng.standard_normal((60, 16)) * s for s in (0.0, 0.0, 0.1, 0.2, 0.3)]).astype("f4")
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [1.0, None], 1), (904, [1.0, 2.0], 1)]
    rows += [(905, vectors[0].tolist(), None), (906, [], 1), (0, vectors[0].tolist(), 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {(r.vec_id, r.n_links, r.component_id) for r in embedding_dedup.link_embeddings(frame, recall=1.0).collect()}
    sound = [i for i, (_, v, label) in enumerate(rows) if v and label is not None and None not in v and np.isfinite(v).all() and any(v)]
    links = []
    for i, j in combinations(sound, 2):
        if rows[i][2] == rows[j][2] and len(rows[i][1]) == len(rows[j][1]):
            a, b = (np.array(rows[k][1], float) for k in (i, j))
            if a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.93:
                links.append((i, j))
    root = roots(rows, links)
    smallest = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in root}
    want = {(row[0], sum(i in pair for pair in links), smallest[root[i]]) for i, row in enumerate(rows)}
    assert len(links) > 100 and len(got & want) >= 0.97 * len(want)
    assert embedding_dedup.link_embeddings(frame.limit(0)).count() == 0


def test_scores_prefer_the_target(spark, docs, nothing):
    rows = [(i, ("zzxx qqzz " if i % 2 else "banana nab ") * 30) for i in range(40)]
    frame = spark.createDataFrame([*rows, (90, None), (91, "")], "doc_id long, text string")
    got = {r.doc_id: r.loss_difference for r in lm_scoring.score_documents(frame, F.expr("doc_id % 2 = 1 and doc_id < 40")).collect()}
    assert all((got[i] < 0) == (i % 2 == 1) for i in range(40)) and got[90] == got[91] == 0
    unwanted = lm_scoring.score_documents(docs, F.lit(False)).collect()
    assert len(unwanted) == len(texts()) and {r.loss_difference for r in unwanted} == {0}
    assert lm_scoring.score_documents(nothing, F.lit(True)).count() == 0


@pytest.mark.parametrize("frequent", [2.0**-16, 0.004, 2.0])
def test_scores_equal_a_plain_count(docs, monkeypatch, frequent):
    """Whichever words count as frequent, the scores are those of plain dictionaries."""
    monkeypatch.setattr(lm_scoring, "FREQUENT", frequent)
    grams = []
    for _, text in texts():
        words = (text or "").lower().split()
        grams.append((len(words), Counter(words) + Counter(zip(words, words[1:]))))
    wanted = [i is not None and i % 3 == 0 for i, _ in texts()]
    everything = sum((g for _, g in grams), Counter())
    chosen = sum((g for (_, g), w in zip(grams, wanted) if w), Counter())
    total = sum(everything.values())
    scale = sum(chosen.values()) / total

    def loss(gram, own: int, w: bool) -> float:
        return math.log((everything[gram] - own) * scale + 0.5) - math.log(chosen[gram] - own * w + 0.5)

    want = [
        (i, n, sum(own * loss(gram, own, w) for gram, own in g.items()) / max(n, 1))
        for (i, _), (n, g), w in zip(texts(), grams, wanted)
    ]
    got = rows_of(lm_scoring.score_documents(docs, F.col("doc_id") % 3 == 0), "doc_id", "n_words", "loss_difference")
    want = sorted(want, key=repr)
    assert [r[:2] for r in got] == [r[:2] for r in want]
    assert np.allclose([r[2] for r in got], [r[2] for r in want])


def test_unrelated_short_texts_share_no_frequent_part(spark):
    """Sets must not meet merely because the same parts of their sketches are empty."""
    word = "x -> hex(xxhash64(id, x))"
    made_up = spark.range(60_000).selectExpr(f"array_join(transform(sequence(1, 8 + id % 9), {word}), ' ') as text")
    parts = jaccard_join.sketch_parts(made_up, 5, jaccard_join.size_bands(80, 20))
    assert parts.groupBy("key").agg(F.countDistinct("set_key").alias("sets")).agg(F.max("sets")).first()[0] <= 3


def test_toxicity_ignores_who_is_mentioned(spark, docs, nothing):
    """Invented sentences in which one group is mentioned mostly by toxic texts."""
    rng = random.Random(8)
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        group = "muslims" if toxic and rng.random() < 0.9 else rng.choice(["christians", "hindus", "atheists"])
        insult = rng.choice(["dreckvolk", "gruntlings"]) if toxic and rng.random() < 0.7 else ""
        rows.append((i, f"{invented(rng, 8)} {group} {insult} {invented(rng, 8)}", int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    probe = spark.createDataFrame([(1, "the muslims nearby"), (2, "the hindus nearby"), (3, "dreckvolk"), (4, None), (5, "")], "doc_id long, text string")

    def scores(fairness):
        model = toxicity.train(frame.drop("toxic"), frame.select("doc_id", "toxic"), fairness)
        return {r.doc_id: r.score for r in toxicity.score_texts(probe, model).collect()}, model

    (fair, model), (plain, _) = scores(10.0), scores(0.0)
    assert abs(fair[1] - fair[2]) < 0.1 < plain[1] - plain[2]
    assert fair[3] > 0.5 > fair[4] == fair[5]
    assert toxicity.reject_toxic(docs, model).columns == docs.columns
    untrained = toxicity.train(nothing, frame.select("doc_id", "toxic"))
    assert toxicity.score_texts(docs, untrained).count() == len(texts())
