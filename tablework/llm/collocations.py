"""Word phrases that stand together far more often than their parts would by chance.

Every word is the start of a suffix: the word and up to four more behind it. Suffixes travel to the task that their
leading word names, where a multikey three-way quicksort splits them by one word after another: the part that equals
the pivot is a phrase, its size the phrase's count, and it alone is split by the next word. Parts smaller than the
least count are given up at once, since no phrase inside them can reach it.

A leading phrase with more suffixes than one task should hold is named by more of its words, so its suffixes spread
over many tasks; its own count is summed from where the suffixes were made. Only which phrases are spread comes from a
sample of documents; every count covers all documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablework.llm.common import mix, word_hashes, written

#: Words in the longest phrase.
LONGEST = 5
#: Characters of text behind one task's suffixes, and suffixes sampled for each such task.
SHARD, SAMPLE = 4_000_000, 1000
#: Bits of the table that tells frequent words. Rare words that share a bit with a frequent one are kept as well.
KNOWN_BITS = 26
#: Marks words that are not among the most common ones, which travel as two bytes.
RARE = 65535
#: Bytes of text taken apart at once, and suffixes packed at once.
SLICE, PACK = 1 << 21, 1 << 20
_PIECE_END = re.compile(rb"[.,;:!?\n-\r]+")
_BLANKED = bytes.maketrans(b".,;:!?", b"      ")
_SPACE = re.compile(rb"\s")
#: Stands between pieces. Texts are lower-cased, so none of their words equals it.
_END = word_hashes(b"A")[0]
_ODD = np.random.default_rng(4).integers(1 << 62, size=LONGEST, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """The lower-cased texts of a batch by language, several joined by line ends."""
    held: dict[str, list[bytes]] = {}
    size: Counter = Counter()
    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
        held.setdefault(lang, []).append(text.as_py().encode("utf-8", "surrogatepass"))
        size[lang] += len(held[lang][-1])
        if size[lang] >= SLICE:
            size[lang] = 0
            yield lang, b"\n".join(held.pop(lang)).lower()
    for lang, texts in held.items():
        yield lang, b"\n".join(texts).lower()


def _codes(lang: str, hashes: np.ndarray) -> np.ndarray:
    """A word's code is never 0 and differs by language."""
    return mix(hashes + word_hashes(b"-" + lang.encode("utf-8", "surrogatepass").hex().encode())) | np.uint64(1)


def _word_counts(docs: DataFrame, least: int) -> DataFrame:
    """lang, word, code, phrase (the code's bytes), n of the words that stand ``least`` times or more.

    Under the empty word, n is the number of all words of the language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, Counter] = {}
            for lang, text in _texts(batch):
                text, start = text.translate(_BLANKED), 0
                while start < len(text):
                    cut = _SPACE.search(text, start + SLICE)
                    end = cut.end() if cut else len(text)
                    counts.setdefault(lang, Counter()).update(text[start:end].split())
                    start = end
            for lang, found in counts.items():
                columns = ([lang] * (len(found) + 1), [*(w.decode("utf-8", "replace") for w in found), ""], [*found.values(), found.total()])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))],
                                                 ["lang", "word", "n"])

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [_codes(lang, word_hashes(word.encode()))[0] if word else np.uint64(0)
                     for lang, word in zip(*(batch.column(c).to_pylist() for c in ("lang", "word")))]
            codes = np.array(codes, np.uint64)
            yield batch.append_column("code", pa.array(codes.view(np.int64))).append_column(
                "phrase", pa.array([c.tobytes() for c in codes], pa.binary()))

    return (docs.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word")
            .agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("word") == ""))
            .mapInArrow(add_codes, "lang string, word string, n long, code long, phrase binary"))


def _known(words: DataFrame) -> np.ndarray:
    """A table of ``2 ** KNOWN_BITS`` bits, in which the last bits of every frequent word's code name a set bit."""
    rows = (words.where("code <> 0").groupBy(F.shiftrightunsigned("code", 6).bitwiseAND((1 << (KNOWN_BITS - 6)) - 1).alias("place"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(code & 63))")).alias("bits")).toPandas())
    table = np.zeros(1 << (KNOWN_BITS - 6), np.uint64)
    table[rows["place"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def _suffixes(lang: str, text: bytes, known: np.ndarray) -> Iterator[np.ndarray]:
    """Columns of ``LONGEST`` codes, one for each place where two frequent words or more follow each other in a piece.

    Behind the end of the piece, or a rare word, a column holds zeros.
    """
    hashes = word_hashes(_PIECE_END.sub(b" A ", text))
    codes = _codes(lang, hashes)
    bits = known[(codes >> np.uint64(6)) & np.uint64(len(known) - 1)] >> (codes & np.uint64(63))
    codes[(hashes == _END) | (bits & np.uint64(1) == 0)] = 0
    codes = np.concatenate([codes, np.zeros(LONGEST, np.uint64)])
    for start in range(0, len(hashes), PACK):
        end = min(start + PACK, len(hashes))
        at = start + np.flatnonzero((codes[start:end] != 0) & (codes[start + 1:end + 1] != 0))
        found = np.stack([codes[at + k] for k in range(LONGEST)])
        for k in range(2, LONGEST):
            found[k][found[k - 1] == 0] = 0
        yield found


def _extended(prefix: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """The hashes of phrases that are one word longer."""
    return mix(prefix + words * _ODD[depth])


def _spread(docs: DataFrame, known: Broadcast, fraction: float) -> np.ndarray:
    """Ascending hashes of the leading phrases that would fill a quarter of a task or more, by a sample of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in _texts(batch):
                for found in _suffixes(lang, text, known.value):
                    prefix = np.zeros(found.shape[1], np.uint64)
                    for depth in range(LONGEST):
                        prefix = _extended(prefix, found[depth], depth)
                        keys, n = np.unique(prefix[found[depth] != 0], return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["prefix", "n"])

    rows = (docs.sample(fraction, seed=1).mapInArrow(count, "prefix long, n long").groupBy("prefix")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= SAMPLE // 4).select("prefix").toPandas())
    return np.sort(rows["prefix"].to_numpy(np.int64).view(np.uint64))


def frequent_suffixes(suffixes: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(suffix, words, count) for every phrase of two words or more that begins ``least`` of the suffixes.

    ``suffixes`` has a column for each suffix and a row for each word; 0 stands behind a suffix's end.
    """
    parts = [(np.arange(suffixes.shape[1]), 0)]
    while parts:
        own, depth = parts.pop()
        if len(own) < least:
            continue
        words = suffixes[depth][own]
        some = np.sort(words[::max(1, len(words) // 9)])
        pivot = some[len(some) // 2]
        equal = own[words == pivot]
        if len(equal) < len(own):
            parts += [(own[words < pivot], depth), (own[words > pivot], depth)]
        if pivot and len(equal) >= least:
            if depth:
                yield int(equal[0]), depth + 1, len(equal)
            if depth + 1 < len(suffixes):
                parts.append((equal, depth + 1))


def _packed(suffixes: np.ndarray, common: np.ndarray) -> bytes:
    """Suffixes as two bytes a word: its place among the common words; 0 behind the end; ``RARE`` for others, whose codes follow."""
    at = np.minimum(np.searchsorted(common, suffixes), len(common) - 1)
    places = np.where(suffixes == 0, 0, np.where(common[at] == suffixes, at + 1, RARE)).astype(np.uint16)
    return np.uint64(suffixes.shape[1]).tobytes() + places.tobytes() + suffixes[places == RARE].tobytes()


def _unpacked(packed: bytes, common: np.ndarray) -> np.ndarray:
    n = int(np.frombuffer(packed, np.uint64, 1)[0])
    places = np.frombuffer(packed, np.uint16, LONGEST * n, 8).reshape(LONGEST, n)
    suffixes = np.concatenate([[np.uint64(0)], common])[np.where(places == RARE, 0, places)]
    suffixes[places == RARE] = np.frombuffer(packed[8 + 2 * LONGEST * n:], np.uint64)
    return suffixes


def _phrase_counts(docs: DataFrame, known: Broadcast, common: Broadcast, spread: Broadcast, tasks: int, least: int) -> DataFrame:
    """phrase (its words' codes, 8 bytes each) and n of all phrases of two words or more that stand ``least`` times."""
    import zstandard

    def pack(found: np.ndarray, task: np.ndarray) -> Iterator[tuple]:
        order = np.lexsort((found[0], task))
        edges = np.flatnonzero(np.diff(task[order], prepend=-1, append=tasks))
        packer = zstandard.ZstdCompressor(level=1)
        for own in (order[a:b] for a, b in zip(edges, edges[1:])):
            yield int(task[own[0]]), None, None, packer.compress(_packed(found[:, own], common.value))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            held, size = [], 0
            for lang, text in _texts(batch):
                for found in _suffixes(lang, text, known.value):
                    task = np.full(found.shape[1], -1)
                    prefix, left = np.zeros(found.shape[1], np.uint64), np.arange(found.shape[1])
                    for depth in range(LONGEST):
                        left = left[found[depth][left] != 0]
                        prefix[left] = _extended(prefix[left], found[depth][left], depth)
                        is_spread = _holds(spread.value, prefix[left])
                        alone, left = left[~is_spread], left[is_spread]
                        task[alone] = (prefix[alone] % np.uint64(tasks)).astype(np.int64)
                        if depth and len(left):
                            _, first, n = np.unique(prefix[left], return_index=True, return_counts=True)
                            for i, count in zip(left[first], n.tolist()):
                                counts[found[:depth + 1, i].tobytes()] += count
                    held.append((found[:, task >= 0], task[task >= 0]))
                    size += len(held[-1][1])
                    if size >= PACK:
                        yield rows(pack(np.concatenate([f for f, _ in held], axis=1), np.concatenate([t for _, t in held])))
                        held, size = [], 0
            if size:
                yield rows(pack(np.concatenate([f for f, _ in held], axis=1), np.concatenate([t for _, t in held])))
            yield rows((int(word_hashes(p.hex().encode())[0] % np.uint64(tasks)), p, n, None) for p, n in counts.items())

    def rows(found: Iterator[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.int64(), pa.binary()))],
                                          ["task", "phrase", "n", "suffixes"])

    def count(group: pa.Table) -> pa.Table:
        counts: Counter = Counter()
        unpacker = zstandard.ZstdDecompressor()
        packed = [np.zeros((LONGEST, 0), np.uint64)]
        for phrase, n, suffixes in zip(*(group[c].to_pylist() for c in ("phrase", "n", "suffixes"))):
            if suffixes is None:
                counts[phrase] += n
            else:
                packed.append(_unpacked(unpacker.decompress(suffixes), common.value))
        found = {p: n for p, n in counts.items() if n >= least}
        suffixes = np.concatenate(packed, axis=1)
        for i, words, n in frequent_suffixes(suffixes, least):
            phrase, prefix = suffixes[:words, i], np.zeros(1, np.uint64)
            for depth in range(words):
                prefix = _extended(prefix, phrase[depth:depth + 1], depth)
            if not _holds(spread.value, prefix)[0]:
                found[phrase.tobytes()] = n
        return pa.table([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["phrase", "n"])

    return (docs.mapInArrow(deal, "task long, phrase binary, n long, suffixes binary").groupBy("task")
            .applyInArrow(count, "phrase binary, n long"))


def _holds(sorted_keys: np.ndarray, asked: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(asked), bool)
    return sorted_keys[np.minimum(np.searchsorted(sorted_keys, asked), len(sorted_keys) - 1)] == asked


def _best(rows: DataFrame, top: int) -> DataFrame:
    """The first ``top`` rows of each language by score and count, with all that tie; sought in parts of a language first."""
    order = [F.desc("score"), F.desc("a")]
    for key in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):
        rows = rows.withColumn("rank", F.rank().over(Window.partitionBy(*key).orderBy(*order))).where(F.col("rank") <= top)
    return rows.drop("rank")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The strongest phrases of two to five words in each language.

    Texts are cut into pieces at .,;:!? and line ends, and pieces into words at spaces and tabs, with A-Z lower-cased.
    Returns lang, rank, phrase, a (how often it stands, ``least`` times or more), l and r (how often its two parts
    stand), n (all words of the language), score (1000 * a * n / (l * r), rounded down) for the cut into two parts with
    the lowest score. A phrase inside a longer one that stands as often is left out. At most ``top`` rows a language, by
    score, a, and phrase. A null language is ``und``; null and empty texts hold no words; repeated rows count each time.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    sc = docs.sparkSession.sparkContext
    words = written(_word_counts(docs, least), "collocations")
    known = sc.broadcast(_known(words))
    size = docs.agg(F.sum(F.length("text")).alias("n")).first()["n"] or 0
    tasks = size // SHARD + 1
    total = words.where("word = ''").agg(F.sum("n").alias("n")).first()["n"] or 0
    spread = sc.broadcast(_spread(docs, known, min(1.0, SAMPLE * tasks / max(total, 1))))
    common = words.where("word <> ''").orderBy(F.desc("n"), "code").limit(RARE - 1).select("code").toPandas()["code"]
    common = sc.broadcast(np.sort(common.to_numpy(np.int64).view(np.uint64)))
    phrases = written(_phrase_counts(docs, known, common, spread, tasks, least), "collocations")

    single = words.where("word <> ''").select("phrase", "n")
    every = phrases.union(single)
    total = words.where("word = ''").select("lang", F.col("n").alias("all"))
    langs = words.where("word <> ''").select(F.col("phrase").alias("word"), "lang").join(total, "lang")
    part = lambda start, size: F.substring("phrase", start, size)
    size = F.length("phrase")
    longer = phrases.where(size > 16).select(F.explode(F.array(part(F.lit(1), size - 8), part(F.lit(9), size))).alias("phrase"), "n")
    cuts = (phrases.withColumn("words", F.explode(F.sequence(F.lit(1), (size / 8 - 1).cast("int"))))
            .withColumns({"first": part(F.lit(1), 8 * F.col("words")), "rest": part(8 * F.col("words") + 1, size),
                          "word": part(F.lit(1), F.lit(8))})
            .join(every.select(F.col("phrase").alias("first"), F.col("n").alias("l")), "first")
            .join(every.select(F.col("phrase").alias("rest"), F.col("n").alias("r")), "rest").join(langs, "word"))
    exact = lambda c: F.col(c).cast("decimal(15,0)")
    cuts = cuts.withColumns({"above": exact("n") * exact("all") * F.lit(1000).cast("decimal(4,0)"), "below": exact("l") * exact("r")})
    scored = (cuts.withColumn("score", F.expr("above div below")).groupBy("phrase", "lang", F.col("n").alias("a"), F.col("all").alias("n"))
              .agg(F.min(F.struct("score", "words", "l", "r")).alias("cut")).select("phrase", "lang", "a", "n", "cut.*"))
    kept = written(_best(scored.join(longer.withColumnRenamed("n", "a"), ["phrase", "a"], "left_anti"), top), "collocations")
    place = F.explode(F.sequence(F.lit(1), F.length("phrase"), F.lit(8))).alias("place")
    spelt = (kept.select("phrase", place).withColumn("code", part(F.col("place"), F.lit(8)))
             .join(words.where("word <> ''").select(F.col("phrase").alias("code"), "word"), "code").groupBy("phrase")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ").alias("text")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "text")
    return (kept.join(spelt, "phrase").withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score"))
