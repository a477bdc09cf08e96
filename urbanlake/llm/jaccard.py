"""Near duplicates: an exact n-gram Jaccard join through a token-group matrix.

Shingles are the tokens. Similar sets are put into groups, and each group keeps the union of its
tokens, as columns of a matrix. A set is compared with the members of a group only if enough of
its tokens can lie in that union.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanlake.llm.common import in_portions, map_columns, small_batches, texts_of, written
from urbanlake.llm.components import components
from urbanlake.llm.words import mixed, run_hashes, word_hashes

#: Shingles whose hash lies in this share of all hashes are indexed.
INDEXED_SHARE = 0.3
#: Columns of the token-group matrix; shingles share them by hash.
_COLUMNS = 1024
#: Tokens that the sets of one group hold together, and those compared with a group at once.
_GROUP_TOKENS = 200_000
_BOUND = np.uint64(int(INDEXED_SHARE * 2**64))


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's ``width``-word shingles, A-Z in lower case.

    A text with fewer words has one shingle, the whole sequence; without words it has none.
    """
    hashes, borders = word_hashes([(t or "").encode().lower() for t in texts])
    runs = run_hashes(hashes, width)
    sets = []
    for begin, end in zip(borders, borders[1:]):
        if end - begin >= width:
            sets.append(np.unique(runs[begin : end - width + 1]))
        else:
            sets.append(run_hashes(hashes[begin:end], end - begin) + np.uint64(end - begin) if end > begin else hashes[:0])
    return sets


def _needed(n: Column, percent: int) -> Column:
    """The least number of shingles that a set of ``n`` shares with a similar one."""
    return F.ceil(n * percent / F.lit(100))


def indexed_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """For each document: ``set_id`` (equal for equal shingle sets), size ``n``, and its
    shingles below the hash bound, or more where a set has so few that ``n`` less the needed ones
    plus one would not be reached."""

    def start():
        def work(ids, texts):
            for a, b in in_portions(texts):
                sets = shingle_sets(texts[a:b], width)
                low = [int(np.searchsorted(s, _BOUND)) for s in sets]
                least = [len(s) - -(-len(s) * percent // 100) + 1 if len(s) else 0 for s in sets]
                yield {
                    "doc_id": ids[a:b],
                    "set_id": [int(mixed(s + np.uint64(len(s))).sum(dtype=np.uint64).astype(np.int64)) for s in sets],
                    "n": [len(s) for s in sets],
                    "tokens": [s[: max(k, p)].astype(np.int64) for s, k, p in zip(sets, low, least)],
                }

        return work

    return map_columns(docs.select("doc_id", "text"), "doc_id long, set_id long, n long, tokens array<long>", start)


def possible_sets(sets: DataFrame, homes: DataFrame, percent: int) -> DataFrame:
    """The rows of ``homes`` whose sets can have a partner.

    A set is out if it has more indexed shingles that no other set has than a similar one may lack.
    """
    rows = sets.where("n > 0 and doc_id is not null").select("set_id", F.explode("tokens").alias("token"))
    met = rows.groupBy("token").agg(F.min("set_id").alias("x"), F.max("set_id").alias("y")).where("x < y").select("token")
    common = rows.join(met, "token").groupBy("set_id").agg(F.count(F.lit(1)).alias("common"))
    alone = F.col("indexed") - F.col("common") / F.col("copies")
    return homes.join(common, "set_id").where(alone <= F.col("n") - _needed(F.col("n"), percent)).select("set_id", "doc_id", "n")


def whole_sets(docs: DataFrame, possible: DataFrame, width: int) -> DataFrame:
    """All shingles of the ``possible`` sets in order, and in ``marks`` their row of the token matrix as bits."""
    texts = texts_of(docs, possible).join(possible, "doc_id").select("set_id", "text")

    def start():
        def work(ids, texts):
            for a, b in in_portions(texts):
                sets = shingle_sets(texts[a:b], width)
                marks = np.zeros((len(sets), _COLUMNS), bool)
                for row, tokens in zip(marks, sets):
                    row[tokens % np.uint64(_COLUMNS)] = True
                yield {"set_id": ids[a:b], "n": [len(s) for s in sets], "tokens": [s.astype(np.int64) for s in sets], "marks": list(np.packbits(marks, axis=1).view(np.int64))}

        return work

    return map_columns(texts, "set_id long, n long, tokens array<long>, marks array<long>", start)


def prefixes(whole: DataFrame, percent: int) -> DataFrame:
    """For each set that can have a partner, the shingles of which a partner must have at least one.

    ``own`` counts its shingles that no other set has.

    Order all shingles by frequency, rarest first, without those of one set only. The first one
    that two similar sets share has at least the needed number less one behind it in either.
    """
    rows = whole.select("set_id", "n", F.explode("tokens").alias("token"))
    seen = [F.count(F.lit(1)).alias("often"), F.min("set_id").alias("x"), F.max("set_id").alias("y")]
    counts = rows.groupBy("token").agg(*seen).where("x < y").select("token", "often")
    shared = F.array_sort(F.collect_set(F.struct("often", "token"))).alias("shared")
    own = rows.join(counts, "token").groupBy("set_id", "n").agg(shared)
    own = own.withColumn("room", (F.size("shared") - _needed(F.col("n"), percent) + 1).cast("int")).where("room > 0")
    prefix = F.slice("shared.token", F.lit(1), F.col("room")).alias("prefix")
    return own.select("set_id", prefix, (F.col("n") - F.size("shared")).alias("own")).join(whole.select("set_id", "n", "marks").dropDuplicates(["set_id"]), "set_id")


def _similar(both: Column | np.ndarray, a: Column | int, b: Column | np.ndarray, percent: int) -> Column | np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` that share ``both`` tokens are similar."""
    return 100 * both >= percent * (a + b - both)


def _with_classes(sets: DataFrame, classes: DataFrame) -> DataFrame:
    return sets.join(classes.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("class", F.coalesce("label", "set_id")).drop("label")


def family_centres(compared: DataFrame) -> DataFrame:
    """The ``centre`` of each set's family, where it isn't the set itself.

    The centre of a token is the set with the fewest tokens of its own: copies differ from their
    original in fewer places than from each other. A set belongs to the centre of most of its tokens.
    """
    rows = compared.select("set_id", "own", F.explode("prefix").alias("token"))
    centres = rows.groupBy("token").agg(F.min(F.struct("own", "set_id")).alias("least")).select("token", F.col("least.set_id").alias("centre"))
    often = rows.join(centres, "token").where("set_id != centre").groupBy("set_id", "centre").agg(F.count(F.lit(1)).alias("often"))
    return often.groupBy("set_id").agg(F.max(F.struct("often", "centre")).alias("best")).select("set_id", "best.centre")


def links_to_centres(centres: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) of the sets that are similar to the centre of their family."""
    side = lambda name: whole.select(F.col("set_id").alias(name), F.col("tokens").alias(f"{name}_tokens"))
    both = F.size(F.array_intersect("a_tokens", "b_tokens"))
    pairs = centres.select(F.col("set_id").alias("a"), F.col("centre").alias("b")).join(side("a"), "a").join(side("b"), "b")
    return pairs.where(_similar(both, F.size("a_tokens"), F.size("b_tokens"), percent)).select("a", "b").distinct()


def token_groups(compared: DataFrame, centres: DataFrame) -> DataFrame:
    """``compared`` with the ``family`` and ``group`` of each set.

    A class is a family; so are the sets around one centre that have no class yet. Large families
    are dealt into several groups. Families are ordered by size, number and kind.
    """
    classes = compared.groupBy("class").agg(F.count(F.lit(1)).alias("members"))
    rows = compared.join(classes, "class").join(centres, "set_id", "left").withColumn("whole_class", F.col("members") > 1)
    rows = rows.withColumn("name", F.when(F.col("whole_class"), F.col("class")).otherwise(F.coalesce("centre", "set_id")))
    families = rows.groupBy("whole_class", "name").agg(F.count(F.lit(1)).alias("size"), F.ceil(F.sum("n") / _GROUP_TOKENS).alias("parts"))
    group = F.xxhash64("whole_class", "name", F.pmod(F.xxhash64("set_id"), "parts")).alias("group")
    return rows.join(families, ["whole_class", "name"]).select("set_id", "n", "class", "marks", "prefix", F.struct("size", "name", "whole_class").alias("family"), group)


def qualifying_groups(grouped: DataFrame, percent: int) -> DataFrame:
    """Pairs of a set (``set_id``) and a ``group`` that can hold similar sets of another class.

    Set and family have a prefix token in common, and no more tokens of the set than it may lack
    lie outside the union of the group's tokens. Of two families, the sets of the lower one ask.
    """
    asking = grouped.select("set_id", F.col("family").alias("own"), F.explode("prefix").alias("token"))
    asked = grouped.select("family", F.explode("prefix").alias("token")).distinct()
    others = (F.col("own") < F.col("family")) | ((F.col("own") == F.col("family")) & ~F.col("own.whole_class") & (F.col("own.size") > 1))
    met = asking.join(asked, "token").where(others).select("set_id", "family").distinct()

    words = range(_COLUMNS // 64)
    groups = grouped.groupBy("family", "group").agg(*(F.bit_or(F.get("marks", F.lit(i))).alias(f"u{i}") for i in words))
    sets = grouped.select("set_id", "n", "marks", F.col("family").alias("own"), F.col("group").alias("own_group"))
    pairs = met.join(sets, "set_id").join(groups, "family").where((F.col("own") != F.col("family")) | (F.col("own_group") <= F.col("group")))
    outside = sum(F.bit_count(F.get("marks", F.lit(i)).bitwiseAND(F.bitwise_not(f"u{i}"))) for i in words)
    return pairs.where(outside <= F.col("n") - _needed(F.col("n"), percent)).select("set_id", "group")


class _OpenGroup:
    """The tokens of a group's members, and which classes have been found to be one."""

    def __init__(self) -> None:
        self.ids, self.classes, self.tokens = [], [], []
        self.same: dict[int, int] = {}

    def add(self, set_id: int, label: int, tokens: np.ndarray) -> None:
        self.ids.append(set_id)
        self.classes.append(label)
        self.tokens.append(tokens)

    def close(self) -> None:
        self.sizes = np.array([len(t) for t in self.tokens])
        flat = np.concatenate(self.tokens)
        order = np.argsort(flat)
        self.flat, self.owner = flat[order], np.repeat(np.arange(len(self.sizes)), self.sizes)[order]

    def _root(self, label: int) -> int:
        while label in self.same:
            label = self.same[label]
        return label

    def links(self, set_id: int, label: int, tokens: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
        """Links of a set with members whose classes are not yet known to be its own."""
        first, last = np.searchsorted(self.flat, tokens), np.searchsorted(self.flat, tokens, side="right")
        if np.count_nonzero(last > first) < -(-len(tokens) * percent // 100):
            return
        counts = last - first
        places = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
        both = np.bincount(self.owner[places], minlength=len(self.sizes))
        for i in np.flatnonzero(_similar(both, len(tokens), self.sizes, percent)):
            mine, other = self._root(label), self._root(self.classes[i])
            if mine != other:
                self.same[other] = mine
                yield set_id, self.ids[i]


def _links_in_groups(percent: int) -> Callable:
    """Compare the asking sets with the members before them, group by group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = group = None
        for batch in small_batches(batches):
            found = []
            keys = zip(*(batch.column(c).to_pylist() for c in ("group", "part")))
            rows = zip(keys, *(batch.column(c).to_pylist() for c in ("asks", "set_id", "class")))
            tokens = batch.column("tokens")
            flat, borders = tokens.flatten().to_numpy(), tokens.offsets.to_numpy()
            borders = borders - borders[0]
            for (place, asks, set_id, label), a, b in zip(rows, borders, borders[1:]):
                if place != key:
                    key, group, is_open = place, _OpenGroup(), False
                if not asks:
                    group.add(set_id, label, flat[a:b])
                    continue
                if not is_open:
                    group.close()
                    is_open = True
                found += group.links(set_id, label, flat[a:b], percent)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])

    return run


def links_between_classes(compared: DataFrame, centres: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join all classes of ``compared`` with similar members."""
    spark = compared.sparkSession
    grouped = written(spark, token_groups(compared, centres), "token_groups")
    asking = written(spark, qualifying_groups(grouped, percent), "qualifying_groups")
    members = grouped.select("set_id", "class", "n", "group")
    parts = asking.join(members.drop("group"), "set_id").groupBy("group").agg(F.ceil(F.sum("n") / _GROUP_TOKENS).cast("int").alias("parts"))
    columns = ["group", "part", "asks", "set_id", "class"]
    ask = asking.join(parts, "group").join(members.drop("group"), "set_id").withColumn("part", F.pmod(F.xxhash64("set_id"), "parts").cast("int")).withColumn("asks", F.lit(True))
    answer = members.join(parts, "group").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("asks", F.lit(False))
    rows = ask.select(*columns).unionByName(answer.select(*columns)).join(whole.select("set_id", "tokens"), "set_id")
    rows = rows.repartition("group", "part").sortWithinPartitions("group", "part", "asks")
    return rows.mapInArrow(_links_in_groups(percent), "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Every document's class of near duplicates: ``doc_id``, ``n_shingles``, ``component_id``.

    Documents are linked when the Jaccard similarity of their sets of ``width``-word shingles is
    at least ``percent`` per cent; ``component_id`` is the smallest ``doc_id`` reachable by links.
    Equal sets are one from the start. First each set is compared with the centre of its family,
    which joins most copies into classes. Then sets are compared with all groups of other classes
    that the token-group matrix cannot rule out. All comparisons are of whole sets; of several
    links between two classes one is enough, and none that joins classes is left out.

    Null and empty texts have no shingles and are alone. ``doc_id`` names a text: repeated rows
    share a class. Rows without id are classed, but never name a class.
    """
    spark = docs.sparkSession
    sets = written(spark, indexed_sets(docs, width, percent), "shingle_sets")
    sized = [F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first(F.size("tokens")).alias("indexed"), F.count(F.lit(1)).alias("copies")]
    homes = written(spark, sets.where("n > 0 and doc_id is not null").groupBy("set_id").agg(*sized), "set_homes")
    possible = written(spark, possible_sets(sets, homes, percent), "possible_sets")
    whole = written(spark, whole_sets(docs, possible, width), "whole_sets")
    compared = written(spark, prefixes(whole, percent), "prefixes")
    centres = written(spark, family_centres(compared), "centres")
    links = written(spark, links_to_centres(centres, whole, percent), "links")
    more = written(spark, links_between_classes(_with_classes(compared, components(links)), centres, whole, percent), "links")
    classes = components(links.union(more))
    classed = _with_classes(homes.select("set_id", "doc_id"), classes)
    first = classed.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    named = classed.join(first, "class").select("set_id", "component_id")
    own = F.when(F.col("n") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return sets.select("doc_id", "set_id", "n").join(named, "set_id", "left").select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row, that of the smallest id, for each class of near duplicates.

    Rows without id count as those of the largest ids, one for each text. Of rows that share an id,
    one is kept for each different text.
    """
    text = F.xxhash64("text")
    named = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(text, 2) + F.lit(1 << 62))).withColumn("_text", text)
    kept = near_duplicates(named.select(F.col("_id").alias("doc_id"), "text"), width, percent).where("component_id = doc_id")
    return named.join(kept.select(F.col("doc_id").alias("_id")).distinct(), "_id", "left_semi").dropDuplicates(["_id", "_text"]).select(docs.columns)
