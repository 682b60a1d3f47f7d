"""V2000 molfile text as line arrays, checked and shredded with Spark SQL.

A molfile is split at line feeds and each line loses one trailing carriage
return; line 1 (the name) is never trimmed, since it may be blank. Line 4 is
the counts line (atoms n and bonds m in the first two 3-character fields),
followed by n fixed-width atom lines, m bond lines and, later, `M  END`.
Charges may come from the atom block or from `M  CHG` lines (which then
override it); isotopes from `M  ISO` lines.
"""

from __future__ import annotations

from ringdex.functions.smiles import ELEMENTS, _sql_list

LINES = "transform(split({c}, '\\n', -1), l -> IF(endswith(l, '\\r'), substr(l, 1, length(l) - 1), l))"

_NUM = "trim(substr(l, {s}, 10)) RLIKE '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$'"
_ATOM_OK = (f"({_NUM.format(s=1)}) AND ({_NUM.format(s=11)}) AND ({_NUM.format(s=21)}) "
            f"AND trim(substr(l, 32, 3)) IN ({_sql_list(ELEMENTS)})")
_BOND_END = "try_cast(trim(substr(l, {s}, 3)) AS INT)"
_BOND_OK = (f"coalesce({_BOND_END.format(s=1)} BETWEEN 1 AND _mn AND {_BOND_END.format(s=4)} BETWEEN 1 AND _mn, false) "
            "AND trim(substr(l, 1, 3)) RLIKE '^[0-9]+$' AND trim(substr(l, 4, 3)) RLIKE '^[0-9]+$'")


def lines_sql(column: str) -> str:
    return LINES.format(c=column)


def counts_sql() -> tuple[str, str, str]:
    """SQL for (counts line ok, n, m) over a `_ml` line array."""
    l4 = "get(_ml, 3)"
    ok = (f"coalesce(size(_ml), 0) >= 4 AND instr({l4}, 'V2000') > 0 AND trim(substr({l4}, 1, 3)) RLIKE '^[0-9]+$' "
          f"AND trim(substr({l4}, 4, 3)) RLIKE '^[0-9]+$'")
    n = f"IF({ok}, CAST(trim(substr({l4}, 1, 3)) AS INT), CAST(NULL AS INT))"
    m = f"IF({ok}, CAST(trim(substr({l4}, 4, 3)) AS INT), CAST(NULL AS INT))"
    return ok, n, m


def valid_sql() -> str:
    """True when `_ml` (lines), `_mn`, `_mm` (counts) describe a well-formed V2000 molfile."""
    atoms = "slice(_ml, 5, _mn)"
    bonds = "slice(_ml, 5 + _mn, _mm)"
    end = "exists(slice(_ml, 5 + _mn + _mm, greatest(size(_ml) - 4 - _mn - _mm, 0)), l -> l = 'M  END')"
    return (f"_mn IS NOT NULL AND size(_ml) >= 4 + _mn + _mm AND forall({atoms}, l -> {_ATOM_OK}) "
            f"AND forall({bonds}, l -> {_BOND_OK}) AND {end}")


# Atom-block charge codes: 1 to 3 are +3 to +1, 5 to 7 are -1 to -3.
CHARGE_CODES = "map(1, 3, 2, 2, 3, 1, 5, -1, 6, -2, 7, -3)"


def property_map_sql(tag: str) -> str:
    """atom -> value from every `M  <tag>` line (count, then atom/value pairs)."""
    entries = (f"flatten(transform(filter(_ml, l -> startswith(l, 'M  {tag}')), l -> "
               "transform(sequence(1, greatest(CAST(size(split(trim(substr(l, 7)), ' +')) / 2 AS INT), 1) - 0), i -> "
               "named_struct('a', try_cast(get(split(trim(substr(l, 7)), ' +'), 2 * i - 1) AS INT), "
               "'v', try_cast(get(split(trim(substr(l, 7)), ' +'), 2 * i) AS INT)))))")
    return (f"map_from_entries(transform(array_distinct(transform(filter({entries}, e -> e.a IS NOT NULL AND e.v IS NOT NULL), "
            "e -> e.a)), a -> named_struct('a', a, 'v', element_at(filter("
            f"{entries}, e -> e.a = a AND e.v IS NOT NULL), -1).v)))")


def atoms_sql() -> str:
    """Array of atom structs (element, x, y, charge, isotope, parity) of a valid molfile."""
    return ("transform(slice(_ml, 5, _mn), (l, i) -> named_struct("
            "'el', trim(substr(l, 32, 3)), "
            "'x', CAST(trim(substr(l, 1, 10)) AS DOUBLE), 'y', CAST(trim(substr(l, 11, 10)) AS DOUBLE), "
            "'chg', IF(_has_chg, coalesce(element_at(_chg, i + 1), 0), "
            f"coalesce(element_at({CHARGE_CODES}, try_cast(trim(substr(l, 37, 3)) AS INT)), 0)), "
            "'iso', coalesce(element_at(_iso, i + 1), 0), "
            "'par', coalesce(try_cast(trim(substr(l, 40, 3)) AS INT), 0)))")


def bonds_sql() -> str:
    """Array of bond structs (a, b as written, type, stereo) of a valid molfile."""
    return ("transform(slice(_ml, 5 + _mn, _mm), l -> named_struct("
            "'a', CAST(trim(substr(l, 1, 3)) AS INT), 'b', CAST(trim(substr(l, 4, 3)) AS INT), "
            "'t', coalesce(try_cast(trim(substr(l, 7, 3)) AS INT), 0), "
            "'st', coalesce(try_cast(trim(substr(l, 10, 3)) AS INT), 0)))")
