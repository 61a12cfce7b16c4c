"""Merkle manifests: one root digest for a dataset, and proofs that single rows belong to it.

Every row is hashed to a leaf. Leaves of a group (say, a language) stand in
order of their ids; each run of ``width`` neighbours is hashed to one node, level
by level, until one node remains. The groups' last nodes are joined to the root
in the same way. The manifest is a table with one row per node, linked to
the node above it, so it can be written next to the dataset.

A delivered copy is checked by a recursive query. It starts at the leaves'
parents and climbs one link per step, folding each received row's digest with its
siblings on the way. Neighbouring leaves climb together, as they share all siblings
above their own run; no row of the copy needs any other row of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.common import saved, shuffle_partitions, small_or_shuffled

WIDTH = 8
FOREST = -1  # the tree over the groups' last nodes
UP = ["up_tree", "up_level", "up_pos"]

#: Folds every member's digest with its siblings in the next node up, until there is none.
CLIMB_SQL = """
WITH RECURSIVE climb AS (
  SELECT first_tree, first_run, members, above, up_tree, up_level, up_pos, slot FROM {starts}
  UNION ALL
  SELECT c.first_tree, c.first_run,
         transform(c.members, m -> named_struct('id', m.id, 'slot', m.slot, 'folded', if(m.folded IS NULL, NULL, unhex(sha2(
           array_join(transform(n.children, (d, i) -> lower(hex(if(i = c.slot, m.folded, d)))), ''), 256))))),
         c.above || filter(n.children, (d, i) -> i <> c.slot),
         n.up_tree, n.up_level, n.up_pos, n.slot
  FROM climb c JOIN {nodes} n ON n.tree = c.up_tree AND n.level = c.up_level AND n.pos = c.up_pos
)
SELECT first_tree, first_run, members, above FROM climb WHERE up_tree IS NULL LIMIT ALL
"""


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row: ``-`` for each NULL, else the value's length in UTF-8 bytes, a colon and the value."""
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _joint_digest(digests: Column) -> Column:
    return F.unhex(F.sha2(F.array_join(F.transform(digests, _hex), ""), 256))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in ``order``, from 0; each task numbers one range of them."""
    ranged = saved(rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    inside = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return ranged.join(F.broadcast(starts), part == F.col("_part")).withColumn("place", F.col("_start") + inside).drop("_at", "_part", "_start")


def _grow(leaves: DataFrame, width: int) -> DataFrame:
    """All nodes above and including ``leaves`` (tree, level, pos, digest, peers); a tree's last node has one peer: itself."""
    level, nodes, most = leaves, leaves, leaves.agg(F.max("peers")).first()[0] or 0
    while most > 1:
        runs = level.where("peers > 1").groupBy("tree", "level", F.expr(f"pos div {width}").alias("run"), "peers")
        joined = runs.agg(F.sort_array(F.collect_list(F.struct("pos", "digest")))["digest"].alias("children"))
        level = saved(
            joined.select("tree", (F.col("level") + 1).alias("level"), F.col("run").alias("pos"), _joint_digest(F.col("children")).alias("digest"), F.ceil(F.col("peers") / width).alias("peers"), "children")
        )
        nodes, most = nodes.unionByName(level, allowMissingColumns=True), -(-most // width)
    return nodes


def _linked(nodes: DataFrame, tree: Column, level: Column, pos: Column, peers: Column, width: int) -> DataFrame:
    """``nodes`` with the place of the node above each, and its slot there; NULL for the root."""
    links = {"up_tree": tree, "up_level": level + 1, "up_pos": F.floor(pos / width), "slot": (pos % width).cast("int")}
    return nodes.withColumns({name: F.when(peers > 1, value) for name, value in links.items()}).drop("peers")


def build_manifest(rows: DataFrame, columns: list[str], id_column: str, group_column: str, width: int = WIDTH) -> DataFrame:
    """The nodes of the Merkle tree over ``columns`` of ``rows``.

    Leaves have the row's ``id`` and ``level`` 0, all others the digests of their
    ``children``. The root alone has no ``up_tree``. Groups stand in the order of
    their values (NULL first), rows of a group by id (NULL first), and rows with
    equal ids by digest. An empty table has no nodes. Columns not named are not read.
    """
    hashed = rows.select(F.col(f"`{group_column}`").alias("grp"), F.col(f"`{id_column}`").alias("id"), row_digest(columns).alias("digest"))
    placed = saved(_numbered(hashed, ["grp", "id", "digest"]))
    groups = saved(placed.groupBy(F.col("grp").alias("of")).agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("peers")))
    leaves = placed.join(small_or_shuffled(groups), F.col("grp").eqNullSafe(F.col("of"))).select(
        "id", "tree", F.lit(0).alias("level"), (F.col("place") - F.col("tree")).alias("pos"), "digest", "peers", F.lit(None).cast("array<binary>").alias("children")
    )
    trees = _grow(leaves, width)
    tops = trees.where("peers = 1")
    ranked = _numbered(tops.select("tree", "digest"), ["tree"])
    n_groups = groups.count()
    forest = _grow(ranked.select(F.lit(FOREST).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("place").alias("pos"), "digest", F.lit(n_groups).cast("long").alias("peers")), width)
    tree, level, pos, peers = (F.col(c) for c in ("tree", "level", "pos", "peers"))
    below = _linked(trees.where("peers > 1"), tree, level, pos, peers, width)
    joints = _linked(tops.join(ranked.select("tree", "place"), "tree"), F.lit(FOREST).cast("long"), F.lit(0), F.col("place"), F.lit(n_groups), width).drop("place")
    above = _linked(forest.where("level > 0"), tree, level, pos, peers, width)
    # A union keeps the partitions of all its parts; every step of a climb would read each of them.
    return saved(below.unionByName(joints).unionByName(above, allowMissingColumns=True).coalesce(shuffle_partitions(rows.sparkSession)))


def verify_rows(manifest: DataFrame, received: DataFrame, columns: list[str], id_column: str) -> DataFrame:
    """For each leaf of ``manifest``, whether the row ``received`` for it is unchanged.

    Columns: the id, ``leaf``, ``subroot`` (of its group) and ``root`` as the
    manifest has them, ``proof_sha256`` over the siblings from the leaf to the
    root, ``folded_root`` as it follows from the received row, and ``verified``.
    A row that was not received has no ``folded_root`` and is not verified; received rows
    whose id the manifest lacks are left out. Rows with equal ids are paired in order of
    their digests.
    """
    spark = manifest.sparkSession
    again = Window.partitionBy("id").orderBy("digest")
    leaves = manifest.where("level = 0").withColumn("copy", F.row_number().over(again))
    got = received.select(F.col(f"`{id_column}`").alias("id"), row_digest(columns).alias("digest")).withColumn("copy", F.row_number().over(again))
    got = got.select(F.col("id").alias("got_id"), F.col("copy").alias("got_copy"), F.col("digest").alias("folded"))
    paired = leaves.join(got, F.col("id").eqNullSafe(F.col("got_id")) & (F.col("copy") == F.col("got_copy")), "left")
    members = F.collect_list(F.struct("id", F.coalesce("slot", F.lit(0)).alias("slot"), "folded"))
    runs = paired.groupBy(*UP).agg(members.alias("members"), F.min("digest").alias("only"))
    nodes = manifest.where("level > 0").select("tree", "level", "pos", "children", *UP, "slot")
    parents = nodes.select(F.struct("tree", "level", "pos").alias("at"), "tree", "children", F.struct(*UP, "slot").alias("next"))
    started = runs.join(parents, F.struct(*UP) == F.col("at"), "left")

    def fold(member: Column) -> Column:
        changed = F.transform("children", lambda d, i: F.when(i == member["slot"], member["folded"]).otherwise(d))
        folded = F.when(member["folded"].isNotNull(), F.when(F.col("children").isNull(), member["folded"]).otherwise(_joint_digest(changed)))
        return F.struct(member["id"].alias("id"), member["slot"].alias("slot"), folded.alias("folded"))

    starts = saved(
        started.select(
            F.col("tree").alias("first_tree"), F.coalesce("children", F.array("only")).alias("first_run"), F.transform("members", fold).alias("members"),
            F.array().cast("array<binary>").alias("above"), "next.*",
        )
    )
    climbed = saved(spark.sql(CLIMB_SQL, starts=starts, nodes=small_or_shuffled(nodes, "size(children)")).coalesce(shuffle_partitions(spark)))
    root = manifest.where("up_tree IS NULL").select("digest").first()
    subroots = manifest.where(f"tree <> {FOREST} AND (up_tree IS NULL OR up_tree = {FOREST})").select(F.col("tree").alias("first_tree"), F.col("digest").alias("subroot"))
    each = climbed.join(small_or_shuffled(saved(subroots)), "first_tree", "left").select("first_run", "above", "subroot", F.explode("members").alias("m"))
    leaf = F.col("first_run")[F.col("m.slot")]
    siblings = F.concat(F.filter("first_run", lambda d, i: i != F.col("m.slot")), "above")
    root_digest = F.lit(bytes(root[0]) if root else None).cast("binary")
    return each.select(
        F.col("m.id").alias(id_column), _hex(leaf).alias("leaf"), _hex(F.coalesce("subroot", leaf)).alias("subroot"), _hex(root_digest).alias("root"),
        _hex(_joint_digest(siblings)).alias("proof_sha256"), _hex(F.col("m.folded")).alias("folded_root"), F.coalesce(F.col("m.folded") == root_digest, F.lit(False)).alias("verified"),
    )
