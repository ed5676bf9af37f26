"""Join helpers: size-checked broadcasts and folder-prefix matching as an equi-join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows below which a lookup table is shipped whole to every task.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast only when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows (a small job); a larger
    table is joined the ordinary way (shuffled), so nothing unbounded is
    ever broadcast.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def ancestor_folders(path: Column) -> Column:
    """Every folder prefix of ``path`` ending in ``/`` (``/``, ``/a/``, ``/a/b/`` ...)."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(1), F.size(parts) - 1),
                       lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")))


def under_root(rows: DataFrame, roots: DataFrame, path: str = "path",
               root: str = "root", how: str = "inner") -> DataFrame:
    """Rows joined to the root folder (ending in ``/``) that is a prefix of their path.

    Each row lists its few ancestor folders and joins on equality, so the
    match is a hash join that needs neither a nested loop nor a broadcast.
    """
    candidates = rows.withColumn("_folder", F.explode(ancestor_folders(F.col(path))))
    matched = candidates.join(roots, F.col("_folder") == roots[root], "inner").drop("_folder")
    if how == "inner":
        return matched
    # Rows under no root keep null root columns (rows must have a unique key).
    missing = rows.join(matched.select(*rows.columns), rows.columns, "left_anti")
    for c in roots.columns:
        missing = missing.withColumn(c, F.lit(None).cast(roots.schema[c].dataType))
    return matched.unionByName(missing)


# Length of the pieces by which texts find the names inside them.
PIECE = 4


def pieces(text: Column) -> Column:
    """All distinct pieces of ``text`` with up to ``PIECE`` characters, the empty one included."""
    def of_length(n: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))),
                           lambda i: F.substring(text, i, n))
    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(PIECE)), of_length)))


def with_rarest_piece(names: DataFrame, name: str, piece: str = "piece") -> DataFrame:
    """``names`` with the piece of column ``name`` that the fewest names share.

    A text that contains the name also contains this piece, so the two meet in a join on
    equality.  Rare pieces keep names with a common beginning from meeting every text.
    """
    whole = F.col(name)
    cut = F.transform(F.sequence(F.lit(1), F.greatest(F.length(whole) - PIECE + 1, F.lit(1))),
                      lambda i: F.substring(whole, i, F.lit(PIECE)))
    cuts = names.select(name).distinct().select(name, F.explode(F.array_distinct(cut)).alias(piece))
    shared = cuts.groupBy(piece).agg(F.count(F.lit(1)).alias("_names"))
    rarest = cuts.join(shared, piece).groupBy(name).agg(F.min(F.struct("_names", piece))[piece].alias(piece))
    return names.join(rarest, name)
