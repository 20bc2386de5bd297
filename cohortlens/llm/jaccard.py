"""N-gram Jaccard join: texts that share most of their word shingles, and the groups they form.

A text's set holds its distinct shingles of five words. Two sets link when the
intersection is at least ``threshold`` of the union. The join is exact:

1. Tasks send each shingle, as bytes packed by shingle range, to the task that counts the
   sets holding it. A shingle of one set only cannot be shared, so only the others return.
   A set with over a quarter of such shingles has no partner and drops out.
2. The rest are compared by prefix filtering under several global token orders. All orders
   put rare shingles first and break ties differently. Linked sets share a prefix token under
   each order, so candidates must pass every filter before the intersection is counted.
3. Equal sets are one class. Each class is first compared with a few leaders of the blocks it
   is in, which joins most large groups. After that, only candidates from different
   components are compared, so a group of copies never expands into all its pairs.

Shingles are compared by their 64-bit hashes, cut to 32 bits within a range.

Defined results for odd rows: NULL, empty and blank texts have an empty set and link with
nothing. Texts of fewer than five words have one shingle, the whole sequence. Repeated rows
are equal sets and return one row each. Rows without ``doc_id`` are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm import words as W
from cohortlens.operators.graph import connected_components
from cohortlens.session import materialize

WIDTH = 5
PERCENT = 75
ORDERS = 3
LEADERS = 8  # sets of a block that all its others are compared with first
PARITY_BITS = 1024

_MEMBER = np.dtype([("doc_id", "<i8"), ("key", "<u8"), ("size", "<u4")])
_SET = np.dtype([("key", "<u8"), ("size", "<u4"), ("count", "<u4")])
_SHARED = np.dtype([("token", "<u4"), ("holders", "<u4")])


def shingles(key: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Distinct shingle hashes of one text's word keys, in ascending order."""
    return np.unique(W.windows(key, min(width, len(key)))) if len(key) else key


def _dealt(part: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """A stable order that brings equal parts together, and where each part starts."""
    ordered = np.sort((part.astype(np.uint64) << np.uint64(40)) | np.arange(len(part), dtype=np.uint64))
    starts = np.searchsorted(ordered, np.arange(parts + 1, dtype=np.uint64) << np.uint64(40))
    return (ordered & np.uint64((1 << 40) - 1)).astype(np.int64), starts


def _part(key: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` ranges of the upper half a 64-bit hash falls in."""
    return (key >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)


def _send_shingles(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # sets that this task has sent already
        for batch in W.slices(batches):
            words = W.spans(W.texts_of(batch["text"]), lower=True)
            members = np.zeros(batch.num_rows, _MEMBER)
            members["doc_id"] = batch["doc_id"].to_numpy(zero_copy_only=False)
            tokens, owners, sets = [], [], []
            for i in range(batch.num_rows):
                own = shingles(words.key[words.first[i]:words.first[i + 1]])
                if not len(own):
                    continue
                with np.errstate(over="ignore"):
                    key = int(W.mix(np.array([np.bitwise_xor.reduce(W.mix(own)) + own.sum()]))[0])
                members["key"][i], members["size"][i] = key, len(own)
                if key not in seen:
                    seen.add(key)
                    owners.append(np.full(len(own), len(sets), np.int64))
                    sets.append((key, len(own), 0))
                    tokens.append(own)
            sets = np.array(sets, _SET)
            token = np.concatenate(tokens) if tokens else np.zeros(0, np.uint64)
            owner = np.concatenate(owners) if owners else np.zeros(0, np.int64)
            order, starts = _dealt(_part(token, parts), parts)
            member_order, member_starts = _dealt(_part(members["key"], parts), parts)
            # Within a range, 32 bits of a scrambled hash are enough to tell shingles apart.
            token, owner = (W.mix(token[order]) >> np.uint64(32)).astype(np.uint32), owner[order]
            out = []
            for p in range(parts):
                own = owner[starts[p]:starts[p + 1]]
                first = np.flatnonzero(np.diff(own, prepend=-1))
                some = sets[own[first]]
                some["count"] = np.diff(first, append=len(own))
                mine = members[member_order[member_starts[p]:member_starts[p + 1]]]
                if len(some) or len(mine):
                    out.append((p, some.tobytes(), token[starts[p]:starts[p + 1]].tobytes(), mine.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in out], t) for i, t in
                 enumerate((pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                names=["part", "sets", "tokens", "members"])

    return run


def _read(rows: list[bytes], kind: np.dtype | type) -> np.ndarray:
    return np.frombuffer(b"".join(rows), kind)


def _count_holders(parts: int):
    """Keep the shingles that several different sets hold, with their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[str, list[bytes]] = {"sets": [], "tokens": [], "members": []}
        part = 0
        for batch in batches:
            if batch.num_rows:
                part = batch["part"][0].as_py()
            for name, blobs in rows.items():
                blobs.extend(batch[name].to_pylist())
        members = b"".join(rows.pop("members"))
        sets, tokens = _read(rows.pop("sets"), _SET), _read(rows.pop("tokens"), np.uint32)
        once = np.zeros(len(sets), bool)  # several tasks may have sent equal sets
        once[np.unique(sets["key"], return_index=True)[1]] = True
        kept = np.repeat(once, sets["count"])
        token, owner = tokens[kept], np.repeat(np.arange(len(sets)), sets["count"])[kept]
        ordered = np.sort(token)
        starts = np.flatnonzero(np.diff(ordered.astype(np.int64), prepend=-1))
        holders = np.diff(starts, append=len(ordered))
        common, holders = ordered[starts[holders > 1]], holders[holders > 1]
        maybe = np.zeros(1 << 24, bool)
        maybe[common >> 8] = True
        at = np.flatnonzero(maybe[token >> 8])
        place = np.minimum(np.searchsorted(common, token[at]), max(len(common) - 1, 0))
        hit = common[place] == token[at] if len(common) else np.zeros(0, bool)
        at, place = at[hit], place[hit]
        shared = np.zeros(len(at), _SHARED)
        shared["token"], shared["holders"] = token[at], holders[place]
        order, starts = _dealt(_part(sets["key"][owner[at]], parts), parts)
        shared, owner = shared[order], owner[at[order]]
        out = []
        for p in range(parts):
            own = owner[starts[p]:starts[p + 1]]
            if len(own):
                first = np.flatnonzero(np.diff(own, prepend=-1))
                some = sets[own[first]]
                some["count"] = np.diff(first, append=len(own))
                out.append((p, part, some.tobytes(), shared[starts[p]:starts[p + 1]].tobytes(), b""))
        out.append((part, part, b"", b"", members))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in out], t) for i, t in
             enumerate((pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
            names=["part", "range", "sets", "shared", "members"])

    return run


def _prefixes(percent: int, orders: int):
    """Sets that may have a partner, with their shared tokens and the prefix under each order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        sets, shared = _read([r["sets"] for r in rows], _SET), _read([r["shared"] for r in rows], _SHARED)
        ranges = np.repeat([r["range"] for r in rows], [len(r["shared"]) // _SHARED.itemsize for r in rows])
        tokens = (ranges.astype(np.uint64) << np.uint64(32)) | shared["token"]
        order = np.argsort(np.repeat(sets["key"], sets["count"]), kind="stable")
        tokens, holders = tokens[order], shared["holders"][order]
        keys, which = np.unique(sets["key"], return_index=True)
        ends = np.cumsum(np.bincount(np.searchsorted(keys, sets["key"]), sets["count"], len(keys))).astype(np.int64)
        out = []
        for key, size, a, b in zip(keys.view(np.int64).tolist(), sets["size"][which].tolist(), ends - np.diff(ends, prepend=0), ends,
                                   strict=True):
            token = tokens[a:b]
            # Linked sets share at least this many tokens; the prefix is one longer than the rest.
            least = -(-percent * size // 100)
            prefix = size - least + 1 - (size - len(token))  # tokens of one set come first in every order
            if prefix < 1:
                continue
            row = [key, size, np.sort(token).view(np.int64)]
            odd = np.bincount(W.mix(token) % np.uint64(PARITY_BITS), minlength=PARITY_BITS).astype(np.uint8) & 1
            row.append(np.packbits(odd).view(np.int64))
            for k in range(orders):
                tie = W.mix(token + np.uint64(k << 48))
                row.append(token[np.lexsort((tie, holders[a:b]))[:prefix]].view(np.int64))
            out.append(row)
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in out], t) for i, t in
             enumerate([pa.int64(), pa.int32(), *[pa.list_(pa.int64())] * (orders + 2)])],
            names=["key", "size", "tokens", "parity", *[f"prefix{k}" for k in range(orders)]])

    return run


def _within_reach(percent: int, differing: str) -> str:
    """Whether two sets may link when at least ``differing`` tokens are in only one of them."""
    return f"{100 + percent} * ({differing}) <= {100 - percent} * (a_size + b_size)"


def _linked(pairs: DataFrame, sets: DataFrame, percent: int, orders: int) -> DataFrame:
    """The pairs ``(a, b)`` of set keys that reach the threshold."""
    names = ["size", "tokens", *[f"prefix{k}" for k in range(1, orders)]]
    left = sets.select(F.col("key").alias("a"), *[F.col(c).alias(f"a_{c}") for c in names])
    right = sets.select(F.col("key").alias("b"), *[F.col(c).alias(f"b_{c}") for c in names])
    both = pairs.join(left, "a").join(right, "b")
    for k in range(1, orders):
        both = both.where(F.arrays_overlap(f"a_prefix{k}", f"b_prefix{k}"))
    common = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return both.where(100 * common >= percent * (F.col("a_size") + F.col("b_size") - common)).select("a", "b")


def jaccard_groups(docs: DataFrame, percent: int = PERCENT, orders: int = ORDERS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sent = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        W.releasing(_send_shingles(parts)), "part int, sets binary, tokens binary, members binary")
    counted = materialize(sent.repartitionById(parts, "part").mapInArrow(
        W.releasing(_count_holders(parts)), "part int, range int, sets binary, shared binary, members binary"))
    prefixes = ", ".join(f"prefix{k} array<bigint>" for k in range(orders))
    sets = materialize(counted.where("length(shared) > 0").select("part", "range", "sets", "shared").repartitionById(parts, "part")
                       .mapInArrow(W.releasing(_prefixes(percent, orders)), f"key long, size int, tokens array<bigint>, parity array<bigint>, {prefixes}"))
    members = counted.where("length(members) > 0").select("members").mapInArrow(
        W.releasing(_members), "doc_id long, key long, n_shingles long")

    # Tokens of one passage are in the same sets; one block stands for all with equal members.
    # A set's place in it is that of its first such token in the whole order.
    facts = sets.select("key", "size", "parity", (F.col("size") - F.size("tokens")).alias("own"))
    posted = sets.select("key", F.posexplode("prefix0").alias("place", "token"))
    blocks = posted.groupBy("token").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("key").cast("decimal(38,0)")).alias("held")).where("n > 1")
    blocks = blocks.select("token", F.min("token").over(Window.partitionBy("n", "held")).alias("block"))
    posted = materialize(posted.join(blocks, "token").groupBy("key", F.col("block").alias("token")).agg(
        F.min("place").alias("place")))
    leaders = posted.groupBy("token").agg(
        *[F.min(F.struct(F.xxhash64("key", F.lit(k)), "key")).alias(f"lead{k}") for k in range(LEADERS)])
    led = posted.join(leaders, "token").select("key", F.posexplode(F.array(*[f"lead{k}.key" for k in range(LEADERS)])))
    stars = (led.where("key != col").groupBy("key", "pos", "col").count()
             .groupBy("key", "pos").agg(F.max(F.struct("count", "col")).alias("best"))
             .select(F.least("key", "best.col").alias("a"), F.greatest("key", "best.col").alias("b")).distinct())
    links = materialize(_linked(stars, sets, percent, orders))
    grouped = connected_components(links)
    posted = (posted.join(grouped, posted["key"] == grouped["node"], "left")
              .select("key", "token", "place", F.coalesce("component", "key").alias("group")))
    mixed = posted.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    posted = materialize(posted.join(mixed, "token", "left_semi").join(facts, "key"))
    # Tokens of one set only, and every odd bit of the other tokens' parities, are tokens in which
    # a pair differs. With both sizes known, a pair must also meet in shorter prefixes: a set's
    # tokens before the shared one cannot be more than the tokens that it may miss.
    odd = " + ".join(f"bit_count(a_parity[{i}] ^ b_parity[{i}])" for i in range(PARITY_BITS // 64))
    common = f"{percent} * (a_size + b_size)"
    rest = (_side(posted, "a").join(_side(posted, "b"), "token").where("a_group < b_group")
            .where(f"{100 + percent} * (a_size - a_own - a_place) >= {common}")
            .where(f"{100 + percent} * (b_size - b_own - b_place) >= {common}")
            .where(_within_reach(percent, f"a_own + b_own + {odd}"))
            .select(F.least("a_key", "b_key").alias("a"), F.greatest("a_key", "b_key").alias("b")).distinct())
    grouped = connected_components(links.union(_linked(rest, sets, percent, orders)))

    # Equal sets of any number join here; only the smallest id of each class is carried on.
    classes = members.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("least_id"))
    named = classes.join(grouped, classes["key"] == grouped["node"]).select("key", "component", "least_id")
    roots = named.groupBy("component").agg(F.min("least_id").alias("root_id"))
    names = (classes.join(named.join(roots, "component").select("key", "root_id"), "key", "left")
             .select("key", F.coalesce("root_id", "least_id").alias("component_id")))
    linked = members.where("n_shingles > 0").join(names, "key").select("doc_id", "n_shingles", "component_id")
    return linked.union(members.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))


def _side(df: DataFrame, name: str) -> DataFrame:
    return df.select("token", *[F.col(c).alias(f"{name}_{c}") for c in df.columns if c != "token"])


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = _read(batch["members"].to_pylist(), _MEMBER)
        yield pa.RecordBatch.from_arrays(
            [pa.array(own["doc_id"].copy()), pa.array(own["key"].copy().view(np.int64)),
             pa.array(own["size"].astype(np.int64))], names=["doc_id", "key", "n_shingles"])


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate texts in ``documents``."""
    return jaccard_groups(spark.read.parquet(f"{folder}/documents.parquet"))
