"""Exact self-join of documents on the Jaccard similarity of their word shingles.

A size-aware heavy-light join finds the candidates. Small sets enumerate their
subsets of the size that two linked sets must share; large sets meet in the
inverted lists of their rarest shingles. The boundary between the two is the
size at which the estimated work is least.

Most list entries name a shingle that no other set has. Tasks therefore ask
first, with a few bytes for each shingle, which of theirs occur elsewhere, and
only those entries form lists. Members of a list that may be linked, by their
sizes, places and sketches, join one group; sketches never rule out a link, so no
link leads out of a group. Within each group all sets are then compared in full,
in blocks: a set travels once to each block of its group, no pair becomes a row,
and every link is counted.

Documents with equal sets count as one node from the start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colloq.llm.components import connected_components
from colloq.llm.shingles import mix, shingle_sets
from colloq.llm.tables import join_counted, number_rows
from colloq.session import materialize

LARGEST_SMALL_SET = 14  # subsets are never enumerated for larger sets
COUNTED_TOGETHER = 2_000_000  # shingles a task holds while it looks for repeats
ORDERING_HINTS = 200_000  # most frequent shingles that are placed last in every set
HINT_COUNT = 16
DISTANCES = (1, 2, 4, 8, 16, 32, 64)  # places between the members of a list that are compared first
SKETCH = 8  # 64-bit words of the parity sketch that bounds a pair's overlap
WIDE_SKETCH = 64  # and of the second sketch of sets of WIDE_FROM elements or more
WIDE_FROM = 800
BLOCK_ENTRIES = 200_000  # list entries that are looked up together
RANGE_ENTRIES = 500_000  # entries of all blocks that a task compares at a time
COMPARED_SETS = 256  # sets of one group that a task compares with as many others

ROW = pa.schema([
    ("doc_id", pa.int64()), ("text_key", pa.int64()), ("node", pa.int64()), ("n", pa.int32()),
    ("prefix", pa.list_(pa.int64())), ("elements", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64())),
    ("wide", pa.list_(pa.int64())), ("block", pa.int64()), ("entries", pa.int32()), ("nodes", pa.binary()),
    ("sizes", pa.binary()), ("lengths", pa.binary()), ("shingles", pa.binary())])
SET_SCHEMA = (
    "doc_id long, text_key long, node long, n int, prefix array<long>, elements array<long>, sketch array<long>, "
    "wide array<long>, block long, entries int, nodes binary, sizes binary, lengths binary, shingles binary")
ENTRY_SCHEMA = "shingle long, previous long, node long, n int, place int"


def shared_size(a: int, b: int, percent: int) -> int:
    """Least intersection of linked sets of ``a`` and ``b`` elements."""
    return -(-percent * (a + b) // (100 + percent))


def subset_sizes(n: int, percent: int, largest: int) -> set[int]:
    """Sizes of the subsets that a set of ``n`` shares with some linked set of up to ``largest``."""
    low, high = -(-percent * n // 100), min(largest, 100 * n // percent)
    return {shared_size(n, m, percent) for m in range(max(1, low), high + 1)}


def _node(elements: np.ndarray) -> int:
    return int.from_bytes(blake2b(elements.tobytes(), digest_size=8).digest(), "little", signed=True)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0] + [len(a) for a in arrays]).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def _repeats(width: int) -> Callable:
    """Shingles that repeat among the documents a task holds at a time, with their counts."""
    def found(held: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        many = counts > 1
        return pa.RecordBatch.from_arrays(
            [pa.array(values[many].view(np.int64)), pa.array(counts[many].astype(np.int64))], ["shingle", "found"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for elements in shingle_sets((t.as_py() for t in batch.column(0)), width):
                held.append(elements)
                size += len(elements)
                if size >= COUNTED_TOGETHER:
                    yield found(held)
                    held, size = [], 0
        if held:
            yield found(held)

    return rows


def _rows(**columns: pa.Array) -> pa.RecordBatch:
    """Rows of the stored sets; columns that are not given are null."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in ROW], schema=ROW)


def _describe(last: np.ndarray, width: int, percent: int) -> Callable:
    """A row for each document, and a row for each block of list entries.

    ``last`` holds frequent shingles, most frequent last; every set puts them
    behind its other shingles. Any order common to all sets gives the same
    links; this one keeps the lists short. Equal sets of one task are described
    once.
    """
    order = np.argsort(last)
    known = last[order]

    def prefix(elements: np.ndarray) -> np.ndarray:
        length = len(elements) - -(-percent * len(elements) // 100) + 1
        at = np.minimum(np.searchsorted(known, elements), max(0, len(known) - 1))
        frequent = known[at] == elements if len(known) else np.zeros(len(elements), bool)
        first = elements[~frequent][:length]
        if len(first) == length:
            return first
        return np.concatenate([first, last[np.sort(order[at[frequent]])][: length - len(first)]])

    def sketch(elements: np.ndarray, words: int) -> np.ndarray:
        odd = np.bincount((elements >> np.uint64(20)).astype(np.int64) % (64 * words), minlength=64 * words) & 1
        return np.packbits(odd.astype(np.uint8)).view(np.int64)

    def block(number: int, held: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        nodes, sizes, firsts = zip(*held)
        flat = np.concatenate(firsts)
        packed = {
            "nodes": np.array(nodes, np.int64), "sizes": np.array(sizes, np.int32),
            "lengths": np.array([len(f) for f in firsts], np.int32), "shingles": flat}
        return _rows(block=pa.array([number], pa.int64()), entries=pa.array([len(flat)], pa.int32()),
                     **{name: pa.array([values.tobytes()], pa.binary()) for name, values in packed.items()})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        number = TaskContext.get().partitionId() << 32
        held, size = [], 0
        for batch in batches:
            nodes, sizes, firsts, small, narrow, wide = [], [], [], [], [], []
            for elements in shingle_sets((t.as_py() for t in batch.column("text")), width):
                n = len(elements)
                node = _node(elements) if n else None
                new = n > 0 and node not in seen
                seen.add(node)
                nodes.append(node)
                sizes.append(n)
                first = prefix(elements) if new else None
                few = new and n <= LARGEST_SMALL_SET
                firsts.append(first.view(np.int64) if few else None)
                small.append(elements.view(np.int64) if few else None)
                narrow.append(sketch(elements, SKETCH) if new else None)
                wide.append(sketch(elements, WIDE_SKETCH) if new and n >= WIDE_FROM else None)
                if new:
                    held.append((node, n, first))
                    size += len(first)
                    if size >= BLOCK_ENTRIES:
                        yield block(number, held)
                        held, size, number = [], 0, number + 1
            lists = {"prefix": firsts, "elements": small, "sketch": narrow, "wide": wide}
            yield _rows(doc_id=batch.column("doc_id"), text_key=batch.column("text_key"), node=pa.array(nodes, pa.int64()),
                        n=pa.array(sizes, pa.int32()), **{k: pa.array(v, pa.list_(pa.int64())) for k, v in lists.items()})
        if held:
            yield block(number, held)

    return rows


def _requests(bits: int) -> Callable:
    """The distinct shingles of each block, by range: the first ``bits`` bits of a shingle, then 32 more."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, shingles in zip(batch.column("block"), batch.column("shingles")):
                keys = np.unique(np.frombuffer(shingles.as_py(), np.uint64))
                ranges, starts = np.unique(keys >> np.uint64(63 - bits) >> np.uint64(1), return_index=True)
                short = (keys << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
                parts = [short[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(short)])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ranges.astype(np.int64)), pa.array([number.as_py()] * len(parts), pa.int64()),
                     pa.array(starts.astype(np.int64)), pa.array(parts, pa.binary())], ["range", "block", "start", "keys"])

    return rows


def _answers(requests: pa.Table) -> pa.Table:
    """For each request, which of its shingles occur in another block (a bit each)."""
    parts = [np.frombuffer(k, np.uint32) for k in requests["keys"].to_pylist()]
    _, places, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    found = np.split(counts[places] > 1, np.cumsum([len(p) for p in parts])[:-1])
    return pa.table({"block": requests["block"], "start": requests["start"],
                     "found": pa.array([np.packbits(f).tobytes() for f in found], pa.binary())})


def _shared_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List entries whose shingle occurs in another set; a few may occur in none."""
    for batch in batches:
        for row in (batch.slice(k, 1).to_pylist()[0] for k in range(len(batch))):
            nodes, sizes, lengths, shingles = (
                np.frombuffer(row[k], t) for k, t in
                (("nodes", np.int64), ("sizes", np.int32), ("lengths", np.int32), ("shingles", np.int64)))
            keys, places, counts = np.unique(shingles.view(np.uint64), return_inverse=True, return_counts=True)
            shared = counts > 1
            starts = [a["start"] for a in row["answers"]] + [len(keys)]
            order = np.argsort(starts, kind="stable").tolist()
            for at, after in zip(order[:-1], order[1:]):
                size = starts[after] - starts[at]
                bits = np.unpackbits(np.frombuffer(row["answers"][at]["found"], np.uint8), count=size)
                shared[starts[at] : starts[after]] |= bits.astype(bool)
            owner = np.repeat(np.arange(len(nodes)), lengths)
            place = np.arange(len(shingles)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            previous = np.concatenate([shingles[:1], shingles[:-1]])
            kept = np.flatnonzero(shared[places])
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles[kept]), pa.array(previous[kept], mask=place[kept] == 0), pa.array(nodes[owner[kept]]),
                 pa.array(sizes[owner[kept]]), pa.array(place[kept].astype(np.int32))],
                ["shingle", "previous", "node", "n", "place"])


def _listed(sets: DataFrame) -> DataFrame:
    """The entries (shingle, previous, node, n, place) of all lists with more than one set."""
    blocks = sets.where("block is not null")
    entries = blocks.agg(F.sum("entries").alias("entries")).first().entries or 0
    bits = max(0, (entries // RANGE_ENTRIES).bit_length())
    answers = materialize(
        blocks.select("block", "shingles").mapInArrow(_requests(bits), "range long, block long, start long, keys binary")
        .groupBy("range").applyInArrow(_answers, "block long, start long, found binary"))
    found = answers.groupBy("block").agg(F.collect_list(F.struct("start", "found")).alias("answers"))
    return (
        blocks.select("block", "nodes", "sizes", "lengths", "shingles").join(found, "block")
        .mapInArrow(_shared_entries, ENTRY_SCHEMA))


def _subsets(largest: int, percent: int) -> Callable:
    """Keys of the subsets that small sets have to share when they are linked."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = [], []
            for k, values in enumerate(batch.column("elements").to_pylist()):
                elements = np.array(values, np.int64).view(np.uint64)
                for size in subset_sizes(len(elements), percent, largest):
                    chosen = np.array(list(combinations(range(len(elements)), size)))
                    keys.append(mix(mix(elements)[chosen].sum(axis=1, dtype=np.uint64) + np.uint64(size)))
                    owners.append(np.full(len(chosen), k))
            if keys:
                own = pa.array(np.concatenate(owners))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.nulls(len(own), pa.int64()), batch.column("node").take(own),
                     batch.column("n").take(own), pa.array(np.zeros(len(own), np.int32))],
                    ["shingle", "previous", "node", "n", "place"])

    return rows


def choose_boundary(small: DataFrame, percent: int) -> int:
    """The largest set size for which enumerating subsets costs less than scanning lists."""
    postings = small.select("n", F.explode("prefix").alias("shingle"))
    lengths = postings.groupBy("shingle").agg(F.count(F.lit(1)).alias("length"))
    cost = {
        r.n: (r.work, r.sets) for r in
        postings.join(lengths, "shingle").groupBy("n").agg(F.sum("length").alias("work"))
        .join(small.groupBy("n").agg(F.count(F.lit(1)).alias("sets")), "n").collect()}

    def total(boundary: int) -> int:
        listed = sum(work for n, (work, _) in cost.items() if n > boundary)
        return listed + sum(
            sets * sum(comb(n, size) for size in subset_sizes(n, percent, boundary))
            for n, (_, sets) in cost.items() if n <= boundary)

    return min(range(LARGEST_SMALL_SET + 1), key=total)


def _may_link(a: dict, b: dict, percent: int):
    """Whether sizes and prefix places (columns or arrays n and place) allow a link.

    The elements in front of a first common shingle are not shared, so an
    intersection has at most n - place elements and a union at least n plus the
    other's place. Subset keys have place 0.
    """
    return ((100 * (a["n"] - a["place"]) >= percent * (a["n"] + b["place"]))
            & (100 * (b["n"] - b["place"]) >= percent * (b["n"] + a["place"]))
            & (100 * a["n"] >= percent * b["n"]) & (100 * b["n"] >= percent * a["n"]))


def _neighbours(percent: int) -> Callable:
    """Pairs (a, b) of sets that lie at one of the DISTANCES in a list and may be linked.

    Rows arrive in order of shingle and size. A list that several tasks share
    lacks the pairs across their borders; the search between groups finds those.
    """
    names = ["shingle", "node", "n", "place"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {c: np.zeros(0, np.int64) for c in names}
        for batch in batches:
            now = {c: batch.column(c).to_numpy().astype(np.int64) for c in names}
            before = len(held["node"])
            now = {c: np.concatenate([held[c], now[c]]) for c in names}
            again = np.zeros(len(now["node"]), bool)  # copies of a set that several tasks described
            again[1:] = (now["node"][1:] == now["node"][:-1]) & (now["shingle"][1:] == now["shingle"][:-1])
            before -= again[:before].sum()
            now = {c: v[~again] for c, v in now.items()}
            pairs = []
            for k in DISTANCES:
                low = max(before, k)
                a = {c: v[low - k : max(low, len(v)) - k] for c, v in now.items()}
                b = {c: v[low:] for c, v in now.items()}
                linked = (a["shingle"] == b["shingle"]) & (a["node"] != b["node"]) & _may_link(a, b, percent)
                pairs.append(np.sort(np.stack([a["node"][linked], b["node"][linked]]), axis=0))
            pairs = np.unique(np.concatenate(pairs, axis=1), axis=1)
            held = {c: v[-max(DISTANCES) :] for c, v in now.items()}
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return rows


def _sketches_allow(percent: int) -> F.Column:
    """Whether two parity sketches allow a link between the sets a and b.

    They differ in at most as many bits as there are elements in one set only.
    Two large sets are held against their wide sketches, too.
    """
    def apart(name: str) -> F.Column:
        differing = F.zip_with(f"{name}_a", f"{name}_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
        return F.aggregate(differing, F.lit(0), lambda total, x: total + x)

    most = (100 - percent) * (F.col("n_a") + F.col("n_b"))
    return ((100 + percent) * apart("sketch") <= most) & F.coalesce((100 + percent) * apart("wide") <= most, F.lit(True))


def _sides(rows: DataFrame, on: list[str]) -> list[DataFrame]:
    """``rows`` twice, with _a and _b behind the names of all columns but ``on``."""
    return [rows.select(*on, *[F.col(c).alias(f"{c}_{k}") for c in rows.columns if c not in on]) for k in "ab"]


def _candidate_groups(lists: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """(node, component): groups of sets such that no link leads from one to another."""
    ordered = lists.repartitionByRange("shingle", "n", "node").sortWithinPartitions("shingle", "n", "node")
    near = ordered.select("shingle", "node", "n", "place").mapInArrow(_neighbours(percent), "a long, b long").distinct()
    a, b = _sides(sketches, [])
    near = near.join(a, F.col("a") == F.col("node_a")).join(b, F.col("b") == F.col("node_b"))
    groups = connected_components(near.where(_sketches_allow(percent)).select("a", "b"))

    grouped = join_counted(lists, groups, "node").withColumn("component", F.coalesce("component", "node"))
    mixed = (
        grouped.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low <> high").select("shingle"))
    open_lists = materialize(grouped.join(mixed, "shingle").distinct().join(sketches.drop("n"), "node"))
    x, y = _sides(open_lists, ["shingle"])
    # Two sets with the same previous shingle meet in its list too, so a run they share gives one row.
    place = [{c: F.col(f"{c}_{k}") for c in ("n", "place")} for k in "ab"]
    rest = materialize(
        x.join(y, "shingle").where(
            F.coalesce(F.col("previous_a") != F.col("previous_b"), F.lit(True))
            & (F.col("node_a") < F.col("node_b")) & (F.col("component_a") != F.col("component_b"))
            & _may_link(*place, percent) & _sketches_allow(percent))
        .select(F.least("component_a", "component_b").alias("a"), F.greatest("component_a", "component_b").alias("b")).distinct())
    merged = connected_components(rest).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    return join_counted(groups.union(rest.select("a", "a")).union(rest.select("b", "b")).distinct(), merged, "component").select(
        "node", F.coalesce("whole", "component").alias("component"))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Common elements of every two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = counts[column] > 1
    column, owner = (np.cumsum(counts > 1) - 1)[column[several]], owner[several]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        own = slice(*np.searchsorted(column, [low, low + 4096]))
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[own], column[own] - low] = 1
        common += held @ held.T
    return common


def _compare(percent: int) -> Callable:
    """Compare the sets of groups in full: links of each node, and the lowest node it reaches by them."""
    def linked(nodes: np.ndarray, copies: np.ndarray, side: np.ndarray, sets: list[np.ndarray]) -> tuple:
        common = _overlaps(sets)
        size = np.array([len(s) for s in sets])
        links = 100 * common >= percent * (size[:, None] + size - common)
        np.fill_diagonal(links, False)
        if side[0] != side[-1]:  # two blocks: links within either are counted elsewhere
            links &= side[:, None] != side
        low, before = nodes, None
        while before is None or (low != before).any():
            before = low
            low = np.minimum(low, np.where(links, low, np.iinfo(np.int64).max).min(axis=1))
        return nodes, links @ copies, low

    def rows(members: pa.Table) -> pa.Table:
        members = members.combine_chunks().sort_by([("component", "ascending"), ("side", "ascending"), ("node", "ascending")])
        component, side, node, copies = (members[c].to_numpy() for c in ("component", "side", "node", "copies"))
        first = np.concatenate([[True], (node[1:] != node[:-1]) | (component[1:] != component[:-1])])
        elements = members["elements"].combine_chunks()
        flat, ends = elements.values.to_numpy(), elements.offsets.to_numpy()
        cuts = np.flatnonzero(np.concatenate([[True], component[1:] != component[:-1], [True]]))
        found = []
        for low, high in zip(cuts[:-1], cuts[1:]):
            own = low + np.flatnonzero(first[low:high])
            found.append(linked(node[own], copies[own], side[own], [flat[ends[k] : ends[k + 1]] for k in own]))
        nodes, links, lowest = map(np.concatenate, zip(*found))
        return pa.table({"node": nodes, "links": links.astype(np.int64), "low": lowest})

    return rows


def _links(groups: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, links, low) from the full sets of all groups, a row for each block that a node was compared with."""
    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s for s in shingle_sets((t.as_py() for t in batch.column(0)), width) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_node(s) for s in found], pa.int64()), _lists(found)], ["node", "elements"])

    members = materialize(number_rows(
        join_counted(nodes, groups, "node", "inner").select("component", "node", "size", "copies", "doc_id"), "component", ["size", "node"]))
    owners = members.select(F.coalesce("doc_id", F.lit(-1)).alias("owner")).distinct()
    texts = join_counted(docs.withColumn("owner", F.coalesce("doc_id", F.lit(-1))), owners, "owner", "left_semi").select("text")

    # A large group is compared block by block; small ones share a task.
    own, blocks = F.floor(F.col("place") / COMPARED_SETS), F.ceil(F.col("n") / COMPARED_SETS)
    packs = max(1, members.count() // (2 * COMPARED_SETS))
    apart = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.struct(
        F.col("component").alias("pack"), F.least(own, other).alias("one"), F.greatest(own, other).alias("two")))
    together = F.array(F.struct(
        F.pmod(F.col("component"), F.lit(packs)).alias("pack"), F.lit(-1).cast("long").alias("one"), F.lit(-1).cast("long").alias("two")))
    tasks = materialize(members.select(
        "node", "component", "copies", own.alias("side"), F.inline(F.when(blocks > 1, apart).otherwise(together))))
    full = texts.mapInArrow(full_sets, "node long, elements array<long>")
    return materialize(
        join_counted(full, tasks, "node", "inner").groupBy("pack", "one", "two")
        .applyInArrow(lambda members: _compare(percent)(members), "node long, links long, low long"))


def similar_documents(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    ``docs`` has doc_id and text; other columns are ignored. Returns one row per
    input row: doc_id, n_shingles, component_id (the smallest doc_id reachable by
    links, its own included), n_texts (distinct shingle sets in the group) and
    n_links (other rows that it is linked with, copies included). Null texts and
    texts without words have an empty set and no links. Rows with a null doc_id
    take part in links but never name a group.
    """
    return _grouped_texts(docs, percent, width).drop("text_key")


def _grouped_texts(docs: DataFrame, percent: int, width: int) -> DataFrame:
    """The rows of ``similar_documents`` with ``text_key``, the hash of the row's text."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    hints = (
        docs.select("text").mapInArrow(_repeats(width), "shingle long, found long")
        .groupBy("shingle").agg(F.sum("found").alias("found")).where(F.col("found") >= HINT_COUNT)
        .orderBy(F.desc("found"), "shingle").limit(ORDERING_HINTS).collect())
    last = np.array([r.shingle for r in reversed(hints)], np.int64).view(np.uint64)
    stored = materialize(docs.mapInArrow(_describe(last, width, percent), SET_SCHEMA))
    sets = stored.where("block is null")
    nodes = materialize(
        sets.where("n > 0").groupBy("node").agg(
            F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.max("n").alias("size")))

    small = sets.where(F.size("prefix") > 0)
    boundary = choose_boundary(small, percent)
    subsets = small.where(F.col("n") <= boundary).mapInArrow(_subsets(boundary, percent), ENTRY_SCHEMA)
    lists = materialize(_listed(stored).where(100 * F.col("n") > percent * boundary).union(subsets))
    listed = materialize(lists.select("node").distinct())
    sketches = materialize(
        join_counted(sets.where("sketch is not null").select("node", "n", "sketch", "wide"), listed, "node", "left_semi")
        .dropDuplicates(["node"]))
    links = _links(materialize(_candidate_groups(lists, sketches, percent)), nodes, docs, width, percent)
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("low").alias("b")))

    named = join_counted(nodes, groups, "node").withColumn("component", F.coalesce("component", "node"))
    named = materialize(join_counted(named, materialize(links.groupBy("node").agg(F.sum("links").alias("links"))), "node"))
    smallest = materialize(
        named.groupBy("component").agg(
            F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("n_texts"), F.sum("copies").alias("rows"))
        .where("rows > 1").drop("rows"))
    of_node = materialize(join_counted(named, smallest, "component", "inner").select(
        "node", "component_id", "n_texts", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return join_counted(sets.select("doc_id", "text_key", "node", F.col("n").cast("long").alias("n_shingles")), of_node, "node").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_texts", F.least("n_shingles", F.lit(1))).alias("n_texts"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_per_group(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group of similar documents.

    Rows that repeat an id and a text are copies too. Where an id has several
    texts, each is judged by its own group. Documents without words are in no
    group, and rows without an id are always kept.
    """
    groups = materialize(_grouped_texts(docs, percent, width).where("doc_id is not null"))
    surplus = materialize(groups.where("doc_id <> component_id").select("doc_id", F.col("text_key").alias("_text_key")).distinct())
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    kept = join_counted(keyed, surplus, ["doc_id", "_text_key"], "left_anti").select(docs.columns)
    repeated = materialize(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    return join_counted(kept, repeated, "doc_id", "left_anti").unionByName(
        join_counted(kept, repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document of the ``documents`` table."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
