"""A Merkle manifest of a table: one root digest for all rows, and a proof for every row.

Every row is a leaf. Within a source, leaves are ordered by id and every three neighbours are hashed into
their parent, level by level, until one digest is left, the subroot. The subroots, ordered by source,
are hashed into the root in the same way. A row's proof holds the siblings met on its way up.

Nodes stay on the row of their first leaf, so all siblings of a level lie at fixed distances: windows
with lag and lead fetch them, masked by the node's place among its three. A window never spans more than
``BLOCK`` neighbouring nodes; their digests are the nodes of the next pass. So a source of any size is
spread over many tasks, and few passes are enough for a table of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import save
from orderlens.operators.views import global_positions

FANOUT, LEVELS = 3, 7
BLOCK = FANOUT**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_STEPS = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """Digest of a row: every field's length in bytes, a colon and its value; a null field is a dash."""
    texts = [F.col(name).cast("string") for name in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _numbered(nodes: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``at``, the place within ``group`` from 0, and the group's ``size``."""
    group = [F.col("group").isNotNull(), F.col("group")]
    placed = global_positions(nodes, [(key, True) for key in (*group, *order)])
    groups = placed.groupBy("group").agg(F.min("position").alias("first"), F.count("*").alias("size"))
    groups = save(groups.withColumnRenamed("group", "name"), "merkle-groups")
    return placed.join(groups, F.col("group").eqNullSafe(F.col("name"))).select(
        *nodes.columns, (F.col("position") - F.col("first")).alias("at"), "size"
    )


def _hash_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """Add ``top``, on a block's first row the digest of the whole block, and ``steps``, the siblings up to it."""
    own = [f"`{c}`" for c in nodes.columns]
    block = f"PARTITION BY `group`, at div {BLOCK} ORDER BY at"
    rows, steps = nodes.selectExpr(*own, "digest AS top"), []
    for reach in (FANOUT**level for level in range(levels)):
        near = lambda side, far, slots: f"if(at div {reach} % {FANOUT} {slots}, {side}(top, {far * reach}) OVER ({block}), NULL)"
        rows = rows.selectExpr(
            *own, *steps, "top",
            f"concat_ws('', {near('lag', 2, '= 2')}, {near('lag', 1, '>= 1')}) AS before",
            f"concat_ws('', {near('lead', 1, '<= 1')}, {near('lead', 2, '= 0')}) AS after",
        )
        step = f"if(at % {reach} = 0 AND size > {reach}, struct(before, after), NULL) AS step{reach}"
        parent = f"if(size > {reach}, sha2(concat(top, after), 256), top)"
        rows = rows.selectExpr(*own, *steps, step, f"if(at % {reach * FANOUT} = 0, {parent}, NULL) AS top")
        steps.append(f"step{reach}")
    # A node's siblings are those of all leaves below it, which follow its row.
    below = f"({block} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    spread = rows.selectExpr(*own, "top", *(f"last({step}, true) OVER {below} AS {step}" for step in steps))
    return spread.selectExpr(*own, "top", f"CAST(filter(array({', '.join(steps)}), s -> s IS NOT NULL) AS {_STEPS}) AS steps")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All passes from the leaves up, and the one digest that is left per group."""
    passes, largest = [], nodes.agg(F.max("size")).first()[0] or 1
    while True:
        levels = next(level for level in range(LEVELS + 1) if FANOUT**level >= min(largest, BLOCK))
        passes.append(save(_hash_blocks(nodes, levels), "merkle-pass"))
        nodes = passes[-1].where(F.col("at") % BLOCK == 0).selectExpr(
            "`group`", f"at div {BLOCK} AS at", f"(size + {BLOCK - 1}) div {BLOCK} AS size", "top AS digest"
        )
        if largest <= BLOCK:
            return passes, nodes
        largest = -(-largest // BLOCK)


def _descend(passes: list[DataFrame], above: DataFrame) -> DataFrame:
    """Hand what ``above`` knows per group down to the leaves, adding each pass's siblings to the proof.

    ``above`` has ``group``, ``at``, ``subroot``, ``root`` and ``proof``.
    """
    for nodes in reversed(passes):
        known = above.select(F.col("group").alias("_group"), F.col("at").alias("_at"), "subroot", "root", "proof")
        own = [c for c in nodes.columns if c not in ("top", "steps")]
        met = F.col("group").eqNullSafe(F.col("_group")) & (F.expr(f"at div {BLOCK}") == F.col("_at"))
        above = nodes.join(known, met).select(*own, "subroot", "root", F.concat("steps", "proof").alias("proof"))
    return above


def _copies(rows: DataFrame) -> DataFrame:
    """Number rows that share an id by their digest, so that each has a key of its own."""
    same = Window.partitionBy("id", F.when(F.col("id").isNull(), F.col("digest"))).orderBy("digest")
    return rows.withColumn("copy", F.row_number().over(same))


def build_manifest(
    docs: DataFrame, fields: tuple[str, ...] = FIELDS, id_col: str = "doc_id", group_col: str = "source"
) -> DataFrame:
    """One row per row of ``docs``: the id, ``copy``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``proof`` lists for every level, from the leaf to the root, the digests ``before`` and ``after`` the
    row's own node, each joined into one text. A digest covers ``fields``; null differs from empty, and
    texts may be of any length. Rows without a source form a source of their own, the first. Rows
    that share an id are ordered and told apart (``copy``) by digest, rows without an id come last in
    their source. Other columns are not read. An empty table has no rows and no root.
    """
    leaves = docs.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), leaf_digest(fields).alias("digest"))
    leaves = save(_copies(leaves), "merkle-leaves")
    passes, subroots = _climb(_numbered(leaves, [F.col("id"), F.col("digest")]))
    # The subroots are the leaves of a tree of their own, which is a single group.
    subroots = save(subroots.select(F.lit(0).alias("all"), F.col("group").alias("source"), "digest"), "merkle-subroots")
    order = [F.col("source").isNotNull(), F.col("source")]
    upper, roots = _climb(_numbered(subroots.withColumnRenamed("all", "group"), order))
    roots = roots.select("group", "at", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.array().cast(_STEPS).alias("proof"))
    sources = _descend(upper, roots).select(
        F.col("source").alias("group"), F.lit(0).alias("at"), F.col("digest").alias("subroot"), "root", "proof"
    )
    return _descend(passes, save(sources, "merkle-sources")).select(
        F.col("id").alias(id_col), "copy", F.col("digest").alias("leaf"), "subroot", "root", "proof"
    )


def proof_digest(proof: Column) -> Column:
    """One digest over all siblings of a proof, from the leaf to the root and from left to right."""
    return digest(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(proof, leaf, lambda node, s: digest(s["before"], node, s["after"]))


def verify(manifest: DataFrame, docs: DataFrame, fields: tuple[str, ...] = FIELDS, id_col: str = "doc_id") -> DataFrame:
    """The manifest with ``folded_root``, computed from the rows as they are in ``docs`` now, and ``verified``.

    A row that changed or is gone isn't verified, and one that is gone has no folded root. Rows that
    share an id are compared in the order of their digests; a changed row without an id counts as gone.
    """
    now = _copies(docs.select(F.col(id_col).alias("id"), leaf_digest(fields).alias("digest")))
    now = now.select(F.struct("id", "copy", F.when(F.col("id").isNull(), F.col("digest")).alias("digest")).alias("_key"), F.col("digest").alias("_now"))
    key = F.struct(F.col(id_col).alias("id"), "copy", F.when(F.col(id_col).isNull(), F.col("leaf")).alias("digest"))
    folded = manifest.withColumn("_of", key).join(now, F.col("_of") == F.col("_key"), "left")
    folded = folded.withColumn("folded_root", fold(F.col("_now"), F.col("proof")))
    return folded.select(*manifest.columns, "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
