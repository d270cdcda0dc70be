"""Merkle manifest of a dataset: one digest vouches for every row, and each row can be checked alone.

A row's digest covers its fields. Within each source the rows stand in order of id, and every ``FAN_OUT``
consecutive digests get a digest of their own, level by level, until one is left: the source's. Those of the sources,
in order of source, are combined in the same way into the root.

The built levels are stored as rows (node, family, parent, slot, last): a node, the digests of all its children, and
its own place below its parent. A recursive query climbs from every row to the root. At each step it appends the
siblings that it meets, which are the row's proof, and folds the digest of the row's present content with them. If the
fold ends in the root, the row is as it was. The up to ``FAN_OUT`` rows below one node climb in one row of the query,
as they meet the same siblings above it, but each has its own fold.

    tree = build(leaves(documents, present_text=...), folder)
    prove(tree)                                             # a row per document, with proof and verdict

Null fields have a digest input of their own, and rows with a null source or id are ordered first. Repeated rows are
leaves of their own with equal proofs as far as their siblings are equal. No documents give no root and no rows. Only
the named columns are read.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.session import work_root

FAN_OUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_HEX = 64
#: Levels above the sources' own digests count from here; no source has so many.
_TOP = 100


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 of all fields, each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    items = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*items), 256)


def leaves(documents: DataFrame, present_text: Column | None = None, id_column: str = "doc_id", group_column: str = "source",
           text_column: str = "text", fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Rows (id, source, leaf, present): each document's digest, and that of its present content.

    ``present_text`` is what the text reads now where it may have changed since; null means unchanged.
    """
    now = [F.coalesce(present_text, text_column) if name == text_column and present_text is not None else F.col(name) for name in fields]
    leaf = row_digest([F.col(name) for name in fields])
    present = F.when(present_text.isNotNull(), row_digest(now)) if present_text is not None else F.lit(None).cast("string")
    return documents.select(F.col(id_column).alias("id"), F.col(group_column).alias("source"), leaf.alias("leaf"), present.alias("present"))


@dataclass(frozen=True)
class Tree:
    """A stored manifest: its folder and the root's digest (None without documents)."""

    spark: SparkSession
    folder: str
    root: str | None

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _placed(rows: DataFrame, group: str, order: list[str], path: str) -> DataFrame:
    """Add each row's ``place`` in its group (from 0), the group's size ``total``, and ``tree``, which numbers the groups in order.

    Rows are dealt out by ranges of group and order, and every partition counts its rows of each group,
    so that a group of any size is numbered by many tasks.
    """
    dealt = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    at = F.monotonically_increasing_id()
    dealt = _stored(dealt.select("*", F.spark_partition_id().alias("part"), at.alias("row")), path)
    counts = dealt.groupBy(F.col("part").alias("p"), F.col(group).alias("g")).agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    whole = Window.partitionBy("g")  # a row for each partition that holds some of the group
    counts = counts.select(
        "p", "g", "first", F.min("first").over(whole).alias("tree"), F.sum("n").over(whole).alias("total"),
        (F.sum("n").over(whole.orderBy("p")) - F.col("n")).alias("before"),
    )
    return dealt.join(counts, (F.col("part") == F.col("p")) & F.col(group).eqNullSafe(F.col("g"))).select(
        *rows.columns, "tree", "total", (F.col("row") - F.col("first") + F.col("before")).alias("place")
    )


def _node(level: int, place: Column) -> Column:
    return F.format_string(f"%d.{level}.%d", F.col("tree"), place)


def _above(level: int) -> list[Column]:
    """Links to the next level: the node that a row's node lies below, and its place there. None above the last one."""
    more = F.col("total") > 1
    return [F.when(more, _node(level + 1, _parent_place())).alias("parent"), F.when(more, F.col("place") % FAN_OUT).cast("int").alias("slot")]


def _parent_place() -> Column:
    return F.floor(F.col("place") / FAN_OUT)


def _levels(rows: DataFrame, level: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """Combine the nodes of all trees until each has one left.

    ``rows`` (node, tree, place, total, digest) are those of one level. Returns the nodes above them with their links, and
    the last node of every tree.
    """
    columns = ["node", "tree", "place", "total", "digest", "family"]
    rows = rows.withColumn("family", F.lit(None).cast("string"))
    last, links = [rows.filter("total = 1").select(*columns)], []
    most = rows.agg(F.max("total")).first()[0] or 0
    while most > 1:
        most, level = -(-most // FAN_OUT), level + 1
        parents = rows.filter("total > 1").groupBy("tree", "total", _parent_place().alias("place")).agg(
            F.array_join(F.sort_array(F.collect_list(F.struct(F.col("place").alias("at"), "digest")))["digest"], "").alias("family")
        )
        rows = _stored(
            parents.select(
                _node(level, F.col("place")).alias("node"), "tree", "place", F.ceil(F.col("total") / FAN_OUT).alias("total"),
                F.sha2("family", 256).alias("digest"), "family",
            ),
            f"{folder}/level-{level:03d}",
        )
        links.append(rows.filter("total > 1").select("node", "family", *_above(level), F.lit(False).alias("last")))
        last.append(rows.filter("total = 1").select(*columns))
    none = rows.limit(0).select("node", "family", *_above(level), F.lit(False).alias("last"))
    return reduce(DataFrame.unionByName, links, none), reduce(DataFrame.unionByName, last)


def build(rows: DataFrame, folder: str) -> Tree:
    """Build the manifest of ``leaves`` rows and store it in ``folder``."""
    placed = _placed(rows, "source", ["id", "leaf"], f"{folder}/leaves")
    members = F.sort_array(F.collect_list(F.struct(F.col("place").alias("at"), "id", "leaf", F.coalesce("present", "leaf").alias("present"))))
    runs = placed.groupBy("tree", "total", _parent_place().alias("place")).agg(members.alias("rows"))
    family = F.array_join(F.col("rows")["leaf"], "")
    runs = _stored(
        runs.select(
            _node(1, F.col("place")).alias("node"), "tree", "place", F.ceil(F.col("total") / FAN_OUT).alias("total"),
            F.when(F.col("total") == 1, family).otherwise(F.sha2(family, 256)).alias("digest"), "rows",
        ),
        f"{folder}/runs",
    )
    nodes, sources = _levels(runs.drop("rows"), 1, f"{folder}/sources")
    sources = _placed(sources.select(F.lit(0).alias("all"), F.col("tree").alias("source"), "node", "digest", "family"), "all", ["source"], f"{folder}/ordered")
    upper, root = _levels(sources.select("node", "tree", "place", "total", "digest"), _TOP, f"{folder}/root")
    ends = sources.select("source", "node", "family", *_above(_TOP), F.lit(True).alias("last"))
    top = root.filter("family is not null").select("node", "family", F.lit(None).cast("string").alias("parent"), F.lit(None).cast("int").alias("slot"), F.lit(False).alias("last"))
    nodes.unionByName(ends.filter("family is not null").drop("source")).unionByName(upper).unionByName(top).write.parquet(f"{folder}/nodes")
    # Only a source of one run has its last node there, so this join meets each source once.
    small = runs.filter("total = 1").select("node", "tree", "rows").join(ends.select(F.col("source").alias("tree"), "parent", "slot", "last"), "tree").drop("tree")
    runs.filter("total > 1").select("node", "rows", *_above(1), F.lit(False).alias("last")).unionByName(small).write.parquet(f"{folder}/starts")
    found = root.select("digest").first()
    return Tree(rows.sparkSession, folder, found and found["digest"])


#: From every run of rows up to the root. Each step adds a row with the siblings met there and the folds so far.
#: LIMIT ALL lifts the limit of a million rows that Spark sets recursive queries by default.
CLIMB_SQL = """
WITH RECURSIVE climb (run, step, parent, slot, last, siblings, source_digest, folds, rows) AS (
    SELECT node, 0, parent, slot, last, '', CAST(NULL AS STRING), transform(rows, (r, i) ->
               if(size(rows) = 1 AND last, r.present, sha2(overlay(array_join(rows.leaf, '') PLACING r.present FROM i * 64 + 1), 256))),
           transform(rows, r -> named_struct('id', r.id, 'leaf', r.leaf))
    FROM {starts}
    UNION ALL
    SELECT c.run, c.step + 1, n.parent, n.slot, n.last, overlay(n.family PLACING '' FROM c.slot * 64 + 1 FOR 64),
           if(c.last, substring(n.family, c.slot * 64 + 1, 64), NULL),
           transform(c.folds, f -> sha2(overlay(n.family PLACING f FROM c.slot * 64 + 1), 256)), NULL
    FROM climb c JOIN {nodes} n ON n.node = c.parent
)
SELECT * FROM climb LIMIT ALL
"""


def prove(tree: Tree) -> DataFrame:
    """A row for each leaf: id, leaf, subroot, root, proof_sha256, folded_root, verified.

    ``proof_sha256`` is the digest of all siblings from the leaf to the root, ``folded_root`` the root that follows from
    them and the row's present content, ``verified`` whether it is the stored one.
    """
    steps = tree.spark.sql(CLIMB_SQL, starts=tree.table("starts"), nodes=tree.table("nodes"))
    climbed = steps.groupBy("run").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("step", "siblings")))["siblings"], "").alias("proof"),
        F.max_by("folds", "step").alias("folds"), F.min_by("rows", "step").alias("rows"), F.max("source_digest").alias("source_digest"),
    )
    rows = climbed.select("proof", "source_digest", "folds", F.array_join(F.col("rows")["leaf"], "").alias("family"), F.posexplode("rows").alias("slot", "row"))
    own = F.overlay("family", F.lit(""), F.col("slot") * _HEX + 1, F.lit(_HEX))
    root = F.lit(tree.root)
    folded = F.col("folds")[F.col("slot")]
    return rows.select(
        "row.id", "row.leaf", F.coalesce("source_digest", root).alias("subroot"), root.alias("root"),
        F.sha2(F.concat(own, "proof"), 256).alias("proof_sha256"), folded.alias("folded_root"), (folded == root).alias("verified"),
    )


def ascii_lower(text: Column | str) -> Column:
    """A-Z in lower case, all other characters as they are."""
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    return F.translate(text, capitals, capitals.lower())


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proofs for all documents, of which some are checked with their capitals lost, as a careless clean-up would leave them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, ascii_lower("text"))
    tree = build(leaves(documents, changed), f"{work_root(spark)}/manifest-{uuid.uuid4().hex}")
    return prove(tree).withColumnRenamed("id", "doc_id")
