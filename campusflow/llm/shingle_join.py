"""Exact Jaccard self-join of documents on word shingles, by token-combination prefixes.

Two sets that are similar enough share their first common shingles within a prefix of
each, in any order that all documents agree on.  Rare shingles come first and are indexed
one by one.  A document can only meet another through frequent shingles alone if most of
its set is frequent; those are dealt into classes, the prefix is extended until two common
shingles must fall into one class, and pairs within a class are indexed.  Documents that
meet in the index are compared by their whole sets.

Texts are handled by a 64-bit hash of their content, so exact copies are one entry.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.components import connected_components
from campusflow.llm.shingles import mixed, shingle_set
from campusflow.llm.tables import staged

# Sizes at which a level begins.  Sets of similarity 3/4 or more lie in the same level or in neighbours.
LEVELS = [1, 2]
while LEVELS[-1] < 1 << 40:
    LEVELS.append(-(-LEVELS[-1] * 4 // 3))

_EVEN = np.uint64((1 << 64) - 2)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str | None]]:
    for batch in batches:
        yield from ((key.as_py(), text.as_py()) for key, text in zip(batch["key"], batch["text"]))


def sketch(own: np.ndarray) -> bytes:
    """Bit sketch of a shingle set; a bit tells whether an odd number of shingles falls on it.

    Two sketches differ in no more bits than the sets differ in shingles, so they can rule a
    pair out but never a link.
    """
    width = 1 << max(6, len(own).bit_length() + 1)
    odd = np.bincount((own & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def measured(docs: DataFrame, words: int, chunk: int = 4_000_000) -> DataFrame:
    """Set sizes and sketches by document, and counts of shingles that recur within a chunk of documents.

    Rows with a ``doc_id`` carry ``key`` and ``n_shingles``, and ``bits`` where the text is new to
    the chunk; rows with ``counts`` carry two packed arrays.  A count covers each distinct text of
    a chunk of ``chunk`` shingles once.
    """
    def measure(batches):
        sets, seen, held = [], set(), 0

        def recurring():
            found, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts > 1
            return pa.RecordBatch.from_pylist([{"hashes": found[often].tobytes(), "counts": counts[often].astype("<i8").tobytes()}], types)

        for batch in batches:
            sizes, bits = [], []
            for key, text in _texts([batch]):
                own = shingle_set(text, words)
                sizes.append(len(own))
                bits.append(None if key in seen else sketch(own))
                if key not in seen:
                    seen.add(key)
                    sets.append(own)
                    held += len(own)
                if held >= chunk:
                    yield recurring()
                    sets, seen, held = [], set(), 0
            none = pa.nulls(len(sizes), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["key"], pa.array(sizes, pa.int64()),
                                              pa.array(bits, pa.binary()), none, none], types.names)
        if sets:
            yield recurring()

    types = pa.schema([("doc_id", pa.int64()), ("key", pa.int64()), ("n_shingles", pa.int64()),
                       ("bits", pa.binary()), ("hashes", pa.binary()), ("counts", pa.binary())])
    return docs.mapInArrow(measure, "doc_id long, key long, n_shingles long, bits binary, hashes binary, counts binary")


def frequent_shingles(counted: DataFrame, most: int = 1 << 19, least: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the shingles that count as frequent, those found most often, and their counts.

    The choice steers the size of the index only.  Results are the same for any choice.
    """
    def unpack(batches):
        for batch in batches:
            for hashes, counts in zip(batch["hashes"], batch["counts"]):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(hashes.as_py(), "<i8")),
                                                  pa.array(np.frombuffer(counts.as_py(), "<i8"))], ["hash", "n"])

    totals = (counted.where("hashes is not null").select("hashes", "counts").mapInArrow(unpack, "hash long, n long")
              .groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    rows = totals.orderBy(F.desc("n"), "hash").limit(most).toArrow()
    hashes = rows["hash"].to_numpy().astype("<i8").view("<u8")
    order = np.argsort(hashes)
    return hashes[order], rows["n"].to_numpy()[order]


def signatures(own: np.ndarray, frequent: np.ndarray, crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of one set, any two sets of similarity 3/4 or more have one in common, and their reach.

    ``crowded`` marks the shingles of ``frequent`` that are too common for one task.  Entries
    made of these alone are odd numbers, all others are even.

    The reach is the largest set that can be similar if the entry is the first shingle in common:
    the later it comes, the fewer shingles are left to share.
    """
    size = len(own)
    overlap = -(-3 * size // 4)
    at = np.searchsorted(frequent, own)
    often = np.zeros(size, bool)
    inside = at < len(frequent)
    often[inside] = frequent[at[inside]] == own[inside]
    found = [own[~often][:size - overlap + 1] & _EVEN]
    common, busy = own[often], crowded[at[often]].astype(np.uint64)
    if len(common) >= overlap:
        level = bisect.bisect_right(LEVELS, size) - 1
        for meeting in (level, level + 1):  # smaller partners come up to this level, larger ones are met in theirs
            salt = mixed(np.array([meeting], np.uint64))
            classes = LEVELS[max(0, meeting - 1)] // 8
            if not classes:  # tiny sets: single shingles
                single = slice(len(common) - overlap + 1)
                found.append(mixed(common[single] ^ salt) & _EVEN | busy[single])
                continue
            prefix = common[:len(common) - overlap + classes + 1]
            of = mixed(prefix) % np.uint64(classes)
            order = np.argsort(of, kind="stable")
            prefix, of, odd = prefix[order], of[order], busy[order]
            for apart in range(1, int(np.bincount(of.astype(np.int64)).max())):
                pair = of[apart:] == of[:-apart]
                marks = mixed(prefix[:-apart][pair] * np.uint64(3) + prefix[apart:][pair] ^ salt)
                found.append(marks & _EVEN | odd[:-apart][pair] & odd[apart:][pair])
    marks = np.concatenate(found)
    reach = np.full(len(marks), 4 * size // 3, np.int64)
    reach[:len(found[0])] = (4 * size - 7 * np.arange(len(found[0]))) // 3
    return marks, reach


def _signed(batches: Iterator[pa.RecordBatch], words: int, shared: Broadcast) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Key, set size, index entries and their reach of each distinct text that has words."""
    seen = set()
    for key, text in _texts(batches):
        if key not in seen:
            seen.add(key)
            own = shingle_set(text, words)
            if len(own):
                yield key, len(own), *signatures(own, *shared.value)


def _planes(numbers: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on: the high bytes of small numbers compress to nothing."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _from_planes(data: pa.Scalar, kind: str) -> np.ndarray:
    planes = np.frombuffer(data.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def index_entries(docs: DataFrame, shared: Broadcast, words: int, buckets: int, chunk: int = 1_000_000) -> DataFrame:
    """Packed even index entries by bucket: ``bucket``, and arrays of signatures, text keys, set sizes and reaches.

    A bucket is small enough for 32 bits to tell its signatures apart.  Texts that meet because two
    signatures agree in these are compared like any others.  Entries are ordered by signature, and
    the steps from one to the next are stored.
    """
    def index(batches):
        found, reaches, keys, sizes, held = [], [], [], [], 0

        def packed():
            marks, counts = np.concatenate(found), [len(x) for x in found]
            place = (marks >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | marks & np.uint64(0xFFFFFFFF)
            order = np.argsort(place)
            present, first = np.unique(place[order] >> np.uint64(32), return_index=True)
            key, size, reach = (np.repeat(np.array(keys, "<i8"), counts), np.repeat(np.array(sizes, "<i4"), counts),
                                np.concatenate(reaches).astype("<i4"))
            steps = [np.diff(x, prepend=x.dtype.type(0)) for x in np.split(place[order].astype("<u4"), first[1:])]
            parts = [map(_planes, steps), *(map(_planes, np.split(column[order], first[1:])) for column in (key, size, reach))]
            return pa.RecordBatch.from_arrays([pa.array(present.astype("<i8")), *(pa.array(part, pa.binary()) for part in parts)],
                                              ["bucket", "marks", "keys", "sizes", "reaches"])

        for key, size, marks, reach in _signed(batches, words, shared):
            even = marks & np.uint64(1) == 0
            found.append(marks[even])
            reaches.append(reach[even])
            keys.append(key)
            sizes.append(size)
            held += len(found[-1])
            if held >= chunk:
                yield packed()
                found, reaches, keys, sizes, held = [], [], [], [], 0
        if found:
            yield packed()

    return docs.select("key", "text").mapInArrow(index, "bucket long, marks binary, keys binary, sizes binary, reaches binary")


def _can_meet(marks: np.ndarray, sizes: np.ndarray, reaches: np.ndarray, most: int = 8) -> np.ndarray:
    """Which entries are within reach of another one of their signature.  All are in groups of more than ``most``."""
    found = np.zeros(len(marks), bool)
    for apart in range(1, most):
        near = np.flatnonzero((marks[apart:] == marks[:-apart]) & (sizes[apart:] <= reaches[:-apart]) & (sizes[:-apart] <= reaches[apart:]))
        found[near], found[near + apart] = True, True
    large = np.flatnonzero(marks[most:] == marks[:-most])
    found[(large[:, None] + np.arange(most + 1)).ravel()] = True
    return found


def _meetings(bucket: pa.Table) -> pa.Table:
    """Texts that share a signature and may have similarity 3/4 by sizes and reach, each with the group's first text."""
    marks = np.concatenate([np.cumsum(_from_planes(x, "<u4"), dtype="<u4") for x in bucket["marks"]])
    keys, sizes, reaches = (np.concatenate([_from_planes(x, kind) for x in bucket[name]])
                            for name, kind in (("keys", "<i8"), ("sizes", "<i4"), ("reaches", "<i4")))
    order = np.lexsort((sizes, marks))
    order = order[_can_meet(marks[order], sizes[order], reaches[order])]
    marks, keys, sizes = marks[order], keys[order], sizes[order].astype(np.int64)
    begins = np.ones(len(marks), bool)
    begins[1:] = (marks[1:] != marks[:-1]) | (3 * sizes[1:] > 4 * sizes[:-1])
    first = np.flatnonzero(begins)
    leader = np.repeat(np.minimum.reduceat(keys, first), np.diff(first, append=len(marks))) if len(first) else keys
    pairs = np.unique(np.stack([leader, keys], 1)[leader != keys], axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def crowded_meetings(docs: DataFrame, shared: Broadcast, words: int) -> DataFrame:
    """Texts that share an odd index entry, each with the entry's first text.

    Any number of texts may share one: minima are combined before the shuffle, and the join can
    be split.  The entries tell set sizes apart already.
    """
    def crowd(batches):
        for key, _, marks, _ in _signed(batches, words, shared):
            odd = marks[marks & np.uint64(1) == 1]
            yield pa.RecordBatch.from_arrays([pa.array(odd.view("<i8")), pa.array(np.full(len(odd), key, "<i8"))], ["mark", "b"])

    entries = staged(docs.select("key", "text").mapInArrow(crowd, "mark long, b long"), "crowded-entries")
    first = entries.groupBy("mark").agg(F.min("b").alias("a"))
    return entries.join(first, "mark").where("a <> b").select("a", "b")


def _keys(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()


def _texts_of(keys: DataFrame, docs: DataFrame, places: int = 1 << 26) -> DataFrame:
    """The texts of ``docs`` that ``keys`` name, once each.

    A bitmap of the wanted keys, 8 MB however many there are, drops most other texts before a shuffle.
    """
    place = F.pmod("key", F.lit(places))
    wanted = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = (F.bitmap_bucket_number(place) == F.col("part")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    likely = docs.select("key", "text").join(F.broadcast(wanted), known, "left_semi")
    return staged(likely.join(keys, "key", "left_semi").dropDuplicates(["key"]), "compared-texts")


def _with_both(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """``pairs`` with the columns of ``rows`` for either key, under names that end in ``_a`` and ``_b``."""
    leaders = rows.join(pairs.select(F.col("a").alias("key")).distinct(), "key", "left_semi")
    one, other = (side.select(F.col("key").alias(x), *[F.col(name).alias(f"{name}_{x}") for name in side.columns if name != "key"])
                  for side, x in ((leaders, "a"), (rows, "b")))
    return pairs.join(other, "b").join(one, "a")


def similar(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two shingle sets have a similarity of 3/4 or more."""
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return 4 * shared >= 3 * (len(one) + len(other) - shared)


def verified(pairs: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """The pairs ``a``, ``b`` of text keys whose whole shingle sets have a similarity of 3/4 or more.

    Only the texts of these pairs are taken from ``docs``, once each.
    """
    def compare(batches):
        last, own = None, None
        for batch in batches:
            alike = []
            for leader, one, other in zip(batch["a"].to_pylist(), batch["text_a"], batch["text_b"]):
                if leader != last:
                    last, own = leader, shingle_set(one.as_py(), words)
                alike.append(similar(own, shingle_set(other.as_py(), words)))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(alike, pa.bool_()))

    both = _with_both(pairs, _texts_of(_keys(pairs), docs))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def not_ruled_out(pairs: DataFrame, drawn: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose sketches differ in few enough bits for a similarity of 3/4."""
    def compare(batches):
        for batch in batches:
            near = []
            for one, other, total in zip(batch["bits_a"], batch["bits_b"], batch["total"].to_pylist()):
                bits = sorted((np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)), key=len)
                folded = np.bitwise_xor.reduce(bits[1].reshape(-1, len(bits[0])), 0)
                near.append(7 * int(np.bitwise_count(folded ^ bits[0]).sum()) <= total)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(near, pa.bool_()))

    both = _with_both(pairs, drawn)
    return both.select("a", "b", "bits_a", "bits_b", (F.col("size_a") + F.col("size_b")).alias("total")).mapInArrow(compare, "a long, b long")


def _possible_links(block: pa.Table, bits: list[bytes]) -> np.ndarray:
    """Rows of different components in a pair of blocks that sizes and sketches don't rule out, in pairs, the most alike first."""
    low, high = block["low"][0].as_py(), block["high"][0].as_py()
    own, root, size = (block[name].to_numpy() for name in ("own", "root", "size"))
    width = np.array([len(x) for x in bits])
    found, unlike = [np.empty((0, 2), np.int32)], [np.empty(0)]
    for each in np.unique(width):
        same, twice = np.flatnonzero(width == each), np.flatnonzero(width == 2 * each)
        wide = np.frombuffer(b"".join(bits[i] for i in twice), np.uint64).reshape(len(twice), 2, each // 8)
        rows = np.concatenate([same, twice])
        narrow = np.frombuffer(b"".join(bits[i] for i in same), np.uint64).reshape(len(same), each // 8)
        sketch = np.concatenate([narrow, wide[:, 0] ^ wide[:, 1]])  # a sketch folds to half its width
        for i, one in enumerate(same):
            among = np.arange(len(rows)) > i
            if low != high:
                among &= own[rows] != own[one]
            among &= (root[rows] != root[one]) & (3 * size[rows] <= 4 * size[one]) & (3 * size[one] <= 4 * size[rows])
            near = np.flatnonzero(among)
            apart = np.bitwise_count(sketch[near] ^ sketch[i]).sum(1, dtype=np.int64)
            total = size[rows[near]] + size[one]
            close = 7 * apart <= total
            others = rows[near[close]].astype(np.int32)
            found.append(np.stack([np.full_like(others, one), others], 1))
            unlike.append(apart[close] / total[close])
    return np.concatenate(found)[np.argsort(np.concatenate(unlike), kind="stable")]


def _joining_links(block: pa.Table, words: int) -> pa.Table:
    """Links between the components of a pair of blocks, as many as it takes to join those that are linked."""
    sets = [shingle_set(text.as_py(), words) for text in block["text"]]
    key, root = block["key"].to_pylist(), block["root"].to_pylist()
    joined, links = {x: x for x in root}, []

    def top(x: int) -> int:
        while joined[x] != x:
            joined[x] = x = joined[joined[x]]
        return x

    for i, j in _possible_links(block, [sketch(x) for x in sets]).tolist():
        one, other = top(root[i]), top(root[j])
        if one != other and similar(sets[i], sets[j]):
            joined[one] = other
            links.append((key[i], key[j]))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def joining_links(first: DataFrame, roots: DataFrame, drawn: DataFrame, docs: DataFrame, words: int,
                  block_texts: int = 500, block_shingles: int = 4_000_000) -> DataFrame:
    """Links between texts that met in the index and lie in different components.

    Texts that met have a first text in common, with which they are compared already.  All that met
    the same one are compared with each other in pairs of blocks, however many they are: by their
    sketches, and those that may have a link by their whole sets.  A block gives a link only where it
    joins two components, so the links are fewer than the texts, and pairs stay within a task.
    """
    met = first.select("a", F.col("b").alias("key")).join(drawn.select("key", "size"), "key")
    placed = staged(met.join(roots, met.key == roots.node, "left").select("a", "key", "size", F.coalesce("root", "key").alias("root")), "met-texts")
    blocks = F.ceil(F.greatest(F.count("*") / block_texts, F.sum("size") / block_shingles)).cast("int")
    apart = staged(placed.groupBy("a").agg(F.min("root").alias("least"), F.max("root").alias("most"), blocks.alias("blocks"))
                   .where("least <> most").select("a", "blocks"), "unsettled-groups")
    dealt = (placed.join(apart, "a").withColumn("own", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("a", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "key", "root", "size"))
    names = dealt.columns

    def may_link(block: pa.Table) -> pa.Table:
        return block.select(names).take(pa.array(np.unique(_possible_links(block, block["bits"].to_pylist()))))

    unsettled = staged(dealt.join(drawn.select("key", "bits"), "key").groupBy("a", "low", "high").applyInArrow(may_link, dealt.schema), "unsettled-texts")
    texts = _texts_of(unsettled.select("key").distinct(), docs)
    return unsettled.join(texts, "key").groupBy("a", "low", "high").applyInArrow(lambda block: _joining_links(block, words), "a long, b long")


def similar_groups(docs: DataFrame, words: int = 5, bucket_entries: int = 250_000) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 3/4 or more of their shingle sets.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links
    reach.  Words are lower-cased (A-Z) and split at ASCII white space.  A text of fewer than
    ``words`` words is one shingle.  Documents without words, null texts included, have none and
    link with nothing.  Repeated rows give a row each.

    Texts that meet in the index are first compared with one of them each, by sketches and, where
    these allow a link, by whole sets.  Only texts that this
    leaves in different components are then compared with each other, so groups of many near
    copies need few comparisons, and no link between components is missed.

    One task holds about ``bucket_entries`` entries of the index.  Shingles that more texts share
    are matched by a join instead.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("key"), "text").where(F.col("text").isNotNull())
    counted = staged(measured(keyed, words), "shingle-counts")
    sizes = counted.where("hashes is null").select("doc_id", "key", "n_shingles")
    total = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    frequent, counts = frequent_shingles(counted)
    crowded = counts > bucket_entries
    shared = docs.sparkSession.sparkContext.broadcast((frequent, crowded))
    entries = index_entries(keyed, shared, words, total // 4 // bucket_entries + 1)
    met = entries.groupBy("bucket").applyInArrow(_meetings, "a long, b long")
    if crowded.any():
        met = met.union(crowded_meetings(keyed, shared, words))
    first = staged(met.distinct(), "first-pairs")

    sketches = counted.where("bits is not null").select("key", F.col("n_shingles").alias("size"), "bits")
    drawn = staged(sketches.join(_keys(first), "key", "left_semi").dropDuplicates(["key"]), "sketches")
    near = staged(not_ruled_out(first, drawn), "near-pairs")
    links = staged(verified(near, keyed, words), "first-links")
    second = staged(joining_links(first, connected_components(links), drawn, keyed, words), "second-links")
    roots = connected_components(links.union(second))

    named = sizes.join(roots, sizes.key == roots.node, "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "key")).alias("root"))
    named = staged(named, "named-documents")
    smallest = staged(named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest")), "smallest-ids")
    linked = named.join(smallest, "root", "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))
    return linked.union(docs.where("text is null").select("doc_id", F.lit(0).cast("long"), F.col("doc_id")))
