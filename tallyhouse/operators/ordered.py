"""Running sums, lag and lead over groups that may be too large for one task.

A standard window sends a whole group to one task. Here the rows are range-partitioned into blocks of similar size,
windows run within each block, and one summary row per block propagates values across block boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.runtime.scratch import materialise


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows sorted ascending by ``order``, which must be unique per group. Empty ``keys`` means one group."""

    blocks: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition ``df`` into blocks, materialised up front because range boundaries come from sampling."""
        blocks = df.repartitionByRange(*keys, *order).selectExpr(
            "*", "spark_partition_id() AS _block"
        )
        return cls(materialise(blocks, "ordered-blocks"), tuple(keys), tuple(order))

    @property
    def rows(self) -> DataFrame:
        return self.blocks.drop("_block")

    def where(self, condition: str) -> OrderedGroups:
        return replace(self, blocks=self.blocks.where(condition))

    def with_running_sum(self, name: str, expr: str) -> OrderedGroups:
        """Add the running sum of ``expr`` per group, including the current row. Summing 1 gives row numbers."""
        windowed = self.blocks.selectExpr(
            "*",
            f"sum({expr}) OVER ({self._within_block} ROWS UNBOUNDED PRECEDING) AS {name}",
        )
        totals = self._edges(windowed, "max", name).withColumn(
            "_value", F.expr("sum(_value) OVER (PARTITION BY _group ORDER BY _block)")
        )
        return self._carry(windowed, totals, "lag", name, f"{name} + nvl(_carried, 0)")

    def with_previous(self, name: str, expr: str) -> OrderedGroups:
        """Add the previous row's value of ``expr`` (lag); null for the first row of a group."""
        return self._with_neighbour(name, expr, "lag", "max")

    def with_next(self, name: str, expr: str) -> OrderedGroups:
        """Add the next row's value of ``expr`` (lead); null for the last row of a group."""
        return self._with_neighbour(name, expr, "lead", "min")

    @property
    def _within_block(self) -> str:
        return f"PARTITION BY {', '.join(('_block', *self.keys))} ORDER BY {', '.join(self.order)}"

    @property
    def _group(self) -> str:
        return f"struct({', '.join(self.keys) or 0})"

    def _with_neighbour(
        self, name: str, expr: str, offset_fn: str, agg_fn: str
    ) -> OrderedGroups:
        # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
        wrapped = f"named_struct('value', {expr})"
        df = self.blocks.selectExpr(
            "*", f"{offset_fn}({wrapped}) OVER ({self._within_block}) AS {name}"
        )
        return self._carry(
            df,
            self._edges(self.blocks, agg_fn, wrapped),
            offset_fn,
            name,
            f"nvl({name}, _carried).value",
        )

    def _edges(self, df: DataFrame, agg_fn: str, expr: str) -> DataFrame:
        """Return the group and value of each block's first (``min``) or last (``max``) row."""
        edge_expr = f"{agg_fn}(struct({self._group} AS _group, {', '.join(self.order)}, {expr} AS _value)) AS edge"
        return (
            df.groupBy("_block")
            .agg(F.expr(edge_expr))
            .select("_block", "edge._group", "edge._value")
        )

    def _carry(
        self,
        df: DataFrame,
        edges: DataFrame,
        offset_fn: str,
        name: str,
        combine_expr: str,
    ) -> OrderedGroups:
        """Propagate each boundary value to the same group's rows in the adjacent block, as ``_carried``."""
        adjacent = edges.selectExpr(
            "_block",
            f"{offset_fn}(struct(_group, _value)) OVER (ORDER BY _block) AS _edge",
        )
        blocks = (
            df.join(F.broadcast(adjacent), "_block")
            .selectExpr(
                "*",
                f"IF(_edge._group <=> {self._group}, _edge._value, NULL) AS _carried",
            )
            .withColumn(name, F.expr(combine_expr))
        )
        return replace(self, blocks=blocks.drop("_edge", "_carried"))
