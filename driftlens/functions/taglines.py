"""Comparison of two tagline maps (selector key to text) as one column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_TAGLINES = "No taglines found"
NO_CHANGES = "No changes"


def _quoted(v: Column, n: int) -> Column:
    return F.concat(F.lit("'"), F.substring(v, 1, n), F.lit("...'"))


def tagline_changes(a: Column, b: Column) -> Column:
    """Struct ``(count, details)`` describing added, removed and changed taglines from ``a`` to ``b``.

    Null maps count as empty and an empty value counts as absent.  Keys are visited in ascending
    code-point order.  Two empty maps give ``No taglines found``; no difference gives ``No changes``.
    """
    empty = F.create_map().cast("map<string,string>")
    ma = F.coalesce(a, empty)
    mb = F.coalesce(b, empty)
    keys = F.array_sort(F.array_union(F.map_keys(ma), F.map_keys(mb)))

    def describe(k: Column) -> Column:
        va = F.coalesce(F.try_element_at(ma, k), F.lit(""))
        vb = F.coalesce(F.try_element_at(mb, k), F.lit(""))
        return (
            F.when((va != "") & (vb == ""), F.concat(F.lit("Removed "), k, F.lit(": "), _quoted(va, 50)))
            .when((va == "") & (vb != ""), F.concat(F.lit("Added "), k, F.lit(": "), _quoted(vb, 50)))
            .when(va != vb, F.concat(F.lit("Changed "), k, F.lit(": "), _quoted(va, 30), F.lit(" -> "), _quoted(vb, 30)))
        )

    details = F.filter(F.transform(keys, describe), lambda d: d.isNotNull())
    no_keys = (F.size(F.map_keys(ma)) + F.size(F.map_keys(mb))) == 0
    count = F.when(no_keys, F.lit(0)).otherwise(F.size(details)).cast("long")
    text = (
        F.when(no_keys, F.lit(NO_TAGLINES))
        .when(F.size(details) == 0, F.lit(NO_CHANGES))
        .otherwise(F.array_join(details, "; "))
    )
    return F.struct(count.alias("tagline_changes"), text.alias("tagline_details"))
