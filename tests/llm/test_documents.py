"""Document operators against plain implementations, on small made-up tables with odd rows."""

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from quill.llm import byte_pairs, exact, packing, queries, sharding, similar, substrings, toxicity


def test_exact_copies(odd_documents, texts):
    largest, sizes = {}, Counter(texts.values())
    for doc_id, text in sorted(texts.items()):
        largest[text] = doc_id
    for settings in ({}, {"bucket_bytes": 100, "depth_limit": 5}):  # one bucket, and a directory that doubles
        got = {r.doc_id: r for r in exact.mark_copies(odd_documents, **settings).collect()}
        assert got.keys() == texts.keys()
        for doc_id, text in texts.items():
            r = got[doc_id]
            assert (r.keep_id, r.group_size, r.kept) == (largest[text], sizes[text], largest[text] == doc_id)
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact.mark_copies(odd_documents.limit(0)).count() == 0


def test_directory_doubles_where_buckets_are_full():
    depth, directory = exact.grow_directory({0: 60, 1: 50, 7: 10}, 3, 100)
    assert depth == 2 + 1 and len(directory) == 8
    assert directory[0] != directory[1] and directory[4] == directory[7]


def test_shards_are_even_and_gapless(spark):
    rows = spark.range(1003).withColumnRenamed("id", "doc_id").selectExpr("doc_id", "'old' shard", "1 slot", "2 cell")
    placed = sharding.assign_shards(rows, "doc_id", 10).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert len(placed) == 1003 and {len(s) for s in slots.values()} == {100, 101}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(rows.limit(0), "doc_id", 10).count() == 0


def test_another_shard_moves_few_rows_when_there_is_slack(spark):
    rows = spark.range(4000).withColumnRenamed("id", "doc_id")
    before, after = ({r.doc_id: r.shard for r in sharding.assign_shards(rows, "doc_id", n, slack=0.25).collect()} for n in (10, 11))
    assert sum(before[i] != after[i] for i in before) < 1000


def test_packed_pieces_hold_every_id_once(odd_documents, texts, tokenizers):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(queries.word_tokenizer())
    pieces = packing.pack_documents(odd_documents.coalesce(1), queries.word_tokenizer(), 2, capacity=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text in texts.items():
        ids = b"".join(bytes(p.ids) for p in sorted(by_doc[doc_id], key=lambda p: p.start))
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [2]
    for inside in by_sequence.values():
        ends = 0
        for p in sorted(inside, key=lambda p: p.offset):
            assert p.offset == ends
            ends += p.length
        assert ends <= 256
    assert len(by_sequence) == -(-sum(p.length for p in pieces) // 256)


def test_sequences_cost_about_the_same():
    lengths = [int(n) for n in np.random.default_rng(1).integers(1, 900, 2000)]
    cost = Counter()
    for _, _, n, sequence, _ in packing.balance(lengths, 4096, 1 / 4096):
        cost[sequence] += n + n * n / 4096
    assert max(cost.values()) < 1.1 * sum(cost.values()) / len(cost)


def test_byte_pairs_equal_the_library_and_round_trip(odd_documents, texts, tokenizers):
    import tiktoken

    ranks = byte_pairs.Ranks.read(f"{tokenizers}/byte_bpe_50k.tiktoken", queries.BYTE_PATTERN)
    library = tiktoken.Encoding("own", pat_str=queries.BYTE_PATTERN, mergeable_ranks=ranks.tokens, special_tokens={})
    got = byte_pairs.decode_ids(byte_pairs.encode_texts(odd_documents, ranks), ranks).collect()
    assert {r.doc_id: r.ids for r in got} == {i: library.encode_ordinary(t) for i, t in texts.items()}
    assert {r.doc_id: bytes(r.decoded).decode() for r in got} == texts


def test_pieces_of_any_length_are_merged_alike():
    """A made-up vocabulary in which the order of the merges matters."""
    tokens = [b"a", b"b", b"c", b"ab", b"bc", b"aa", b"abab", b"caa", b"aab"]
    ranks = {token: i for i, token in enumerate(tokens)}
    for data in (b"a", b"aaa", b"abcab", b"ababab", b"caabcaab", b"aabbccaabab" * 9):
        assert byte_pairs.merge_long(data, ranks) == byte_pairs.merge_short(data, ranks)
    assert byte_pairs.merge_long(b"ab" * 200_000, ranks) == [6] * 100_000


def test_repeated_windows_go(odd_documents, texts):
    seen, want = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = text.encode().split()
        keep = [True] * len(words)
        for start in range(len(words) - 19):
            window = tuple(words[start:start + 20])
            if window in seen:
                keep[start:start + 20] = [False] * 20
            seen.add(window)
        want[doc_id] = (len(words), keep.count(False), b" ".join(w for w, k in zip(words, keep) if k).decode())
    for rows in (odd_documents.coalesce(1), odd_documents.repartition(5)):
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in substrings.remove_repeats(rows).collect()} == want


def test_windows_around_a_shared_line_are_spread(spark):
    """Made-up documents of their own words around one short line that all share."""
    line = " ".join(f"shared{i}" for i in range(12))
    rows = [(i, " ".join([*(f"a{i}x{k}" for k in range(20)), line, *(f"b{i}x{k}" for k in range(20))])) for i in range(600)]
    rows += [(1000 + i, rows[i][1]) for i in range(0, 600, 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    texts = docs.selectExpr("doc_id", "cast(text as binary) text")
    windows = defaultdict(int)
    for r in substrings.packed_windows(texts, 20, 8, sampled=4).where("part >= 0").collect():
        table = substrings.from_bytes(bytes(r.data))
        windows[r.bucket, r.part] += sum(table["n_words"].to_pylist()) - 19 * len(table) if "words" in table.column_names else len(table)
    assert max(windows.values()) < 0.1 * sum(windows.values())
    got = {r.doc_id: r.n_removed for r in substrings.remove_repeats(docs).collect()}
    assert got == {i: 52 if i >= 1000 else 0 for i, _ in rows}


def similar_groups(texts):
    sets = {}
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_documents(odd_documents, texts):
    got = similar.similar_documents(odd_documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == similar_groups(texts)


def test_similar_documents_in_a_large_region(spark):
    """A chain of made-up texts, each near to the next but not to the first, all around one common part."""
    rng = np.random.default_rng(3)
    words = [f"c{i}" for i in range(60)]
    rows = []
    for i in range(40):
        if i % 8:
            words[int(rng.integers(0, 60))] = f"new{i}"
        rows.append((i, " ".join(words)))
    got = similar.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), cell_shingles=500).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == similar_groups(dict(rows))


def test_every_link_of_a_large_region_counts(spark):
    """Made-up texts: 30 that are all near to each other, a chain, two alone, and a copy of one."""
    base = [f"c{i}" for i in range(120)]
    rows = [(i, " ".join([*base[:i], f"new{i}", *base[i + 1:]])) for i in range(30)]
    words = [f"d{i}" for i in range(60)]
    for i in range(30, 60):
        words[i * 7 % 60] = f"new{i}"
        rows.append((i, " ".join(words)))
    rows += [(60, " ".join(f"e{i}" for i in range(40))), (61, " ".join(f"e{i}" for i in range(41))), (62, rows[0][1])]
    sets = {i: frozenset(zip(*(text.split()[k:] for k in range(5)))) for i, text in rows}
    want = {i: sum(a != b and 100 * len(a & b) >= 80 * len(a | b) for b in set(sets.values())) for i, a in sets.items()}
    assert want[0] == want[62] == 29 and want[60] == 1
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for cell_shingles in (500, 1 << 18):
        assert {r.doc_id: r.n_links for r in similar.similar_documents(docs, cell_shingles=cell_shingles).collect()} == want


def test_cells_link_what_comparing_all_pairs_links():
    rng = np.random.default_rng(7)
    sets = [np.flatnonzero(rng.random(60) < 0.85) for _ in range(50)]
    cell = pa.table({"doc_id": range(50), "component": range(50), "apart": [i > 0 for i in range(50)], "shingles": [s.tolist() for s in sets]})
    linked = similar.links_in_cell(cell, 80).to_pylist()

    def groups(pairs):
        group = list(range(50))
        for a, b in pairs:
            group = [group[a] if g == group[b] else g for g in group]
        return {frozenset(i for i in range(50) if group[i] == g) for g in group}

    near = [(a, b) for a in range(50) for b in range(a) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))]
    assert 1 < len(groups(near)) < 50
    assert groups((p["a"], p["b"]) for p in linked) == groups(near) and len(linked) < len(near)


def test_toxicity_learns_marking_words(spark):
    """Made-up neutral texts; toxic ones hold one of two invented insults."""
    rng = np.random.default_rng(0)
    rows = []
    for i in range(400):
        words = [f"{'abcdefgh'[k % 8]}{'xyz'[k % 3]}lorem" for k in rng.integers(0, 50, 30)]
        if i % 8 == 0:
            words[3] = ("Grunkle", "snorfing")[i // 8 % 2]
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(300)] + [(5, None)], "doc_id long, toxic int")
    examples = toxicity.fit_examples(docs, labels)
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, examples).collect()}
    assert len(got) == 402
    assert all((got[i] >= 0.5) == (i % 8 == 0) for i in range(400)) and got[900] == got[901] < 0.5
    nothing = toxicity.fit_examples(docs, labels.limit(0))
    assert {r.score for r in toxicity.score_toxicity(docs, nothing).collect()} == {0.0}


def test_toxicity_learns_words_that_few_toxic_examples_have(spark):
    """Made-up neutral texts; 600 toxic ones hold a common invented insult, six others a rare one."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(2500):
        words = [f"{'abcdefgh'[k % 8]}{'xyz'[k % 3]}lorem" for k in rng.integers(0, 50, 20)]
        if i < 608:
            words[3] = "grunkle" if i < 600 else "vizzock"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 608)) for i in range(2500) if i not in (606, 607)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_examples(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i < 608) for i in range(2500))


def test_block_bounds_give_the_exact_nearest_examples():
    rng = np.random.default_rng(5)
    blocks = np.where(rng.random((6, 20, toxicity.BLOCK_ROWS)) < 0.1, rng.random((6, 20, toxicity.BLOCK_ROWS)), 0)
    examples = toxicity.Examples([str(i) for i in range(20)], np.ones(20), np.arange(384), np.zeros(384), blocks, 0.1, 0.0)
    weights = np.zeros(20)
    weights[[2, 5, 11]] = 1 + np.log([1, 2, 3])
    cosines = np.einsum("t,btr->br", weights / np.linalg.norm(weights), blocks).ravel()
    rows, found = examples.nearest({2: 1, 5: 2, 11: 3}, 10)
    assert np.allclose(found, np.sort(cosines)[::-1][:10]) and np.allclose(cosines[rows], found)


def test_held_out_rule_is_the_remainder_of_the_checksum(spark):
    rows = spark.range(50).withColumnRenamed("id", "doc_id").select("doc_id", queries.held_out().alias("held")).collect()
    assert all(r.held == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
