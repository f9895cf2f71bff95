"""Phrase collocation mining: word sequences that occur together more often than their parts suggest.

Tasks hash every n-gram of their texts with prefix polynomials over word hashes
and send on one fingerprint for each different n-gram, with its count and a
pointer to one occurrence. Only fingerprints that are frequent enough over all
tasks are followed to their texts, where the words are read and counted exactly,
so no collision of fingerprints can change a result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quill.llm.columns import slices, tasks_for
from quill.session import stored

SLICE_BYTES, TOKENS_BYTES = 8 << 20, 1 << 20
# Parts of a bucket whose n-grams are summed up one after the other.
BUCKET_PARTS = 8
# An n-gram's place among those that are sorted at a time.
PLACE_BITS = 24
BASE = np.uint64(0x9E3779B97F4A7C15)
# Bytes that no UTF-8 text has, as marks between pieces of a text and between texts.
PIECE_END, TEXT_END = b"\xff", b"\xfe"
SPLIT = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", PIECE_END * 10 + b" ")


def tokens_of(text: bytes) -> list[bytes]:
    """Lower-case words, with marks where pieces of the text end: no phrase crosses one. Only A to Z have another case."""
    return text.lower().translate(SPLIT).replace(PIECE_END, b" \xff ").replace(TEXT_END, b" \xfe ").split()


def _planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers, the lowest bytes of all first, then the second ones and so on: small numbers compress well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def fingerprints(texts: list[bytes], groups: np.ndarray, longest: int) -> tuple[np.ndarray, ...]:
    """Every different n-gram of up to ``longest`` words in each group of texts.

    Returns ``(fingerprint, words, count, text, position)`` in the order of the
    n-grams' first places: the text's number, and the token's there. The n-gram of no words counts all words.
    """
    known: defaultdict[bytes, int] = defaultdict(count().__next__)
    piece_end, text_end = known[PIECE_END], known[TEXT_END]
    # Python objects for few texts at a time; what stays of a word is its number.
    cuts = np.flatnonzero(np.diff(np.cumsum([0, *map(len, texts)]) // TOKENS_BYTES, append=-1)).tolist()
    parts = []
    for start, stop in zip([0, *cuts], [*cuts, len(texts)]):
        if stop > start:
            tokens = tokens_of(TEXT_END.join(texts[start:stop]) + TEXT_END)
            parts.append(np.fromiter(map(known.__getitem__, tokens), np.int32, len(tokens)))
    words = np.concatenate(parts)[:-1]
    text = (words == text_end).cumsum(dtype=np.int32)
    starts = np.concatenate([[0], np.flatnonzero(words == text_end) + 1])
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, known), np.uint64, len(known))[words]
    # Prefix sums of hash * base^-i; the difference of two, times a power of the base, is an n-gram's polynomial.
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    up, down = (np.concatenate([np.ones(1, np.uint64), np.full(len(words) + longest, b)]).cumprod() for b in (BASE, inverse))
    sums = np.concatenate([np.zeros(1, np.uint64), (hashes * down[:len(words)]).cumsum()])
    prints = np.zeros((len(words), longest + 1), np.uint64)
    counts = np.zeros((len(words), longest + 1), np.int32)
    whole = words > piece_end + 1
    for n in range(longest + 1):
        every = np.flatnonzero(whole)
        found = (sums[every + n] - sums[every]) * up[every + max(n - 1, 0)] + groups[text[every]] * up[n + 1]
        found = (found ^ found >> np.uint64(32)) * BASE
        prints[every, n] = found
        for start in range(0, len(every), 1 << PLACE_BITS):
            # Sorting numbers is much faster than sorting an index: the fingerprint's upper bits, then the place.
            at = np.arange(len(every[start:start + (1 << PLACE_BITS)]), dtype=np.uint64)
            packed = np.sort(found[start:start + len(at)] >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | at)
            at = every[start + (packed & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)]
            # A new n-gram starts where the fingerprint changes, or the words behind it do.
            new = packed[1:] >> np.uint64(PLACE_BITS) != packed[:-1] >> np.uint64(PLACE_BITS)
            same = np.flatnonzero(~new)
            left, right = at[same], at[same + 1]
            differ = groups[text[left]] != groups[text[right]]
            for k in range(n):
                differ |= words[left + k] != words[right + k]
            new[same[differ]] = True
            firsts = np.concatenate([[0], np.flatnonzero(new) + 1])
            counts[at[firsts], n] = np.diff(np.append(firsts, len(at)))
        whole = whole[:-1] & (words[n:] > piece_end + 1) if n else whole
    # There are several times more n-grams than words, so only small numbers are kept for each, and one step's are gone before the next.
    del hashes, up, down, sums, every, found
    held = np.flatnonzero(counts)
    prints, counts = prints.ravel()[held], counts.ravel()[held]
    size = (held % (longest + 1)).astype(np.uint8)
    held //= longest + 1
    place = held.astype(np.int32)
    del held
    within = text[place]
    return prints, size, counts, within, place - starts.astype(np.int32)[within]


def frequent_places(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """``key, places``: where the texts hold n-grams whose fingerprints occur ``least`` times or more.

    ``texts`` has the columns ``key, language, text``, ``key`` being a number. Each place stands for a different
    n-gram of a task's slice and is one number: token position, count there, and words in the last three bits.
    """
    buckets = tasks_for(texts)

    def hash_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            groups = np.array([xxhash.xxh3_64_intdigest(g) for g in batch["language"].to_pylist()], np.uint64)
            prints, sizes, counts, texts, places = fingerprints(batch["text"].to_pylist(), groups, longest)
            keys = batch["key"].to_numpy()
            # The bucket stands for the lower bits, so four bytes are enough: equal ones of different n-grams only cost
            # a look at the text. Three bits hold the n-gram's size.
            bucket = ((prints & np.uint64(0xFFFFFF)).astype(np.uint32) % np.uint32(buckets)).astype(np.uint16 if buckets < 1 << 16 else np.uint32)
            prints = (prints >> np.uint64(35)).astype(np.uint32) << np.uint32(3) | sizes
            order = np.argsort(bucket, kind="stable").astype(np.int32)
            cuts = np.concatenate([[0], np.bincount(bucket, minlength=buckets).cumsum()])
            del bucket, sizes
            for i in np.flatnonzero(np.diff(cuts)).tolist():
                some = order[cuts[i]:cuts[i + 1]]
                runs = np.concatenate([[0], np.flatnonzero(np.diff(texts[some])) + 1])  # neighbours from one text share its key
                columns = [_planes(prints[some]), _planes(counts[some]), _planes(places[some]), keys[texts[some[runs]]].tobytes(),
                           _planes(np.diff(np.append(runs, len(some))))]
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), *[pa.array([c], pa.binary()) for c in columns]],
                                                 ["bucket", "prints", "counts", "places", "keys", "runs"])

    def frequent(rows: list[dict[str, bytes]]) -> Iterator[pa.RecordBatch]:
        for part in range(BUCKET_PARTS):
            some = []
            for row in rows:
                prints = _from_planes(row["prints"])
                at = np.flatnonzero(prints >> 3 & BUCKET_PARTS - 1 == part)
                keys = np.repeat(np.frombuffer(row["keys"], np.int64), _from_planes(row["runs"]))
                some.append((prints[at], keys[at], *(_from_planes(row[name])[at] for name in ("counts", "places"))))
            prints, keys, counts, places = map(np.concatenate, zip(*some))
            if not len(prints):
                continue
            order = np.argsort(prints)
            firsts = np.concatenate([[0], np.flatnonzero(np.diff(prints[order])) + 1])
            totals = np.add.reduceat(counts[order], firsts, dtype=np.int64)
            kept = order[np.repeat(totals >= least, np.diff(np.append(firsts, len(order))))]
            place = (places[kept].astype(np.int64) << 30 | counts[kept]) << 3 | prints[kept] & 7
            yield pa.RecordBatch.from_arrays([pa.array(keys[kept]), pa.array(place)], ["key", "place"])

    def keep_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict[str, bytes]] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and held[0]["bucket"] != row["bucket"]:
                    yield from frequent(held)
                    held = []
                held.append(row)
        if held:
            yield from frequent(held)

    hashed = texts.mapInArrow(hash_all, "bucket int, prints binary, counts binary, places binary, keys binary, runs binary")
    dealt = hashed.repartition(tasks_for(texts), "bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(keep_frequent, "key long, place long").groupBy("key").agg(F.collect_list("place").alias("places"))


def count_phrases(docs: DataFrame, longest: int, least: int, language: Column, text_col: str = "text") -> DataFrame:
    """``language, phrase, words, n``: every phrase of up to ``longest`` words (7 at most) that occurs ``least`` times or more.

    The phrase of no words gives the number of all words.
    """
    data = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    texts = docs.select(language.alias("language"), data.alias("text")).where(F.length("text") > 0)
    # Rows of equal key are copies, whose pointers are as good as each other's.
    texts = texts.select(F.xxhash64("language", "text").alias("key"), "language", "text")

    def read_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            found: dict[tuple[str, bytes, int], int] = {}
            for language, text, places in zip(*[batch[c].to_pylist() for c in ("language", "text", "places")]):
                tokens = tokens_of(text)
                for place in places:
                    start, n, words = place >> 33, place >> 3 & (1 << 30) - 1, place & 7
                    phrase = (language, b" ".join(tokens[start:start + words]), words)
                    found[phrase] = found.get(phrase, 0) + n
            columns = list(zip(*[(g, phrase.decode(), words, n) for (g, phrase, words), n in found.items()])) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.int64()))],
                                             ["language", "phrase", "words", "n"])

    pointed = frequent_places(texts, longest, least).join(texts.dropDuplicates(["key"]), "key")
    counted = pointed.select("language", "text", "places").mapInArrow(read_phrases, "language string, phrase string, words int, n long")
    return counted.groupBy("language", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def collocations(counts: DataFrame, covered_percent: int = 80) -> DataFrame:
    """Score the phrases of two words and more in what :func:`count_phrases` returns.

    Cutting a phrase in two gives ``l`` and ``r``, how often its parts occur, and
    the score ``2,000,000 * a / (l + r)``, rounded down, where ``a`` is how often
    the phrase occurs: a million if the parts occur nowhere else. The cut of the
    lowest score counts, the earliest of equal ones. Phrases are left out if a
    longer one holds them and occurs at least ``covered_percent`` as often.
    Returns ``language, phrase, a, l, r, n, score``; ``n`` is the language's number of words.
    """
    words = F.split("phrase", " ")
    phrases = counts.where("words > 1").select("language", "phrase", F.col("n").alias("a"), "words")

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice(words, start, length), " ")

    one = F.lit(1)
    cuts = phrases.select("*", F.explode_outer(F.sequence(one, F.col("words") - 1)).alias("k"))
    cuts = cuts.select("*", part(one, F.col("k")).alias("first"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    for name, size in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("language", F.col("phrase").alias(name), F.col("n").alias(size)), ["language", name])
    # Numbers beyond 64 bits stay exact as decimals.
    score = F.expr("2000000BD * CAST(a AS DECIMAL(20, 0)) DIV (CAST(l AS DECIMAL(20, 0)) + CAST(r AS DECIMAL(20, 0)))")
    lowest = cuts.groupBy("language", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(one, F.col("words") - size + 1), lambda start: part(start, size))))
    covered = phrases.where("words > 2").select("language", "a", F.explode_outer(inner).alias("phrase"))
    covered = covered.groupBy("language", "phrase").agg(F.max("a").alias("longer"))
    totals = counts.where("words = 0").select("language", F.col("n").alias("all_words"))
    kept = lowest.join(covered, ["language", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {covered_percent} * a")
    return kept.join(totals, "language").select("language", "phrase", "a", "cut.l", "cut.r", F.col("all_words").alias("n"), "cut.score")


def best_collocations(docs: DataFrame, language: Column, longest: int = 4, least: int = 30, top: int = 2000,
                      text_col: str = "text") -> DataFrame:
    """The ``top`` collocations of each language, by score, then count, then phrase.

    Phrases are runs of words between the marks ``. , ; : ! ?`` and line ends,
    with A to Z in lower case, that occur at least ``least`` times. Returns
    ``language, rank`` and the columns of :func:`collocations`. Null and empty
    texts hold no words; repeated rows count each time. Without frequent phrases there are no rows.
    """
    counts = stored(count_phrases(docs, longest, least, language, text_col), "phrase_counts")
    order = Window.partitionBy("language").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations(counts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("language", "rank", "phrase", "a", "l", "r", "n", "score")
