"""The rules of SMILES text: its tokens, and whether they are well-formed, as Spark SQL expressions.

A structure is checked inside its own row: the text is cut into tokens with
one regular expression, then a single `aggregate` fold walks the tokens with
a small state. ringdex.functions.reader reads atoms and bonds by the same rules.
"""

from __future__ import annotations

# Element symbols, periodic-table order (used to validate bracket atoms).
ELEMENTS = (
    "H He Li Be B C N O F Ne Na Mg Al Si P S Cl Ar K Ca Sc Ti V Cr Mn Fe Co Ni Cu Zn Ga Ge As Se Br Kr "
    "Rb Sr Y Zr Nb Mo Tc Ru Rh Pd Ag Cd In Sn Sb Te I Xe Cs Ba La Ce Pr Nd Pm Sm Eu Gd Tb Dy Ho Er Tm "
    "Yb Lu Hf Ta W Re Os Ir Pt Au Hg Tl Pb Bi Po At Rn Fr Ra Ac Th Pa U Np Pu Am Cm Bk Cf Es Fm Md No "
    "Lr Rf Db Sg Bh Hs Mt Ds Rg Cn Nh Fl Mc Lv Ts Og"
).split()

# Atoms allowed outside brackets (the organic subset), aromatic forms in lower case.
ORGANIC = ("B", "C", "N", "O", "P", "S", "F", "Cl", "Br", "I", "b", "c", "n", "o", "p", "s")

# Aromatic symbols allowed inside brackets.
AROMATIC_BRACKET = ("b", "c", "n", "o", "p", "s", "se", "as")

# Default valences of the organic subset, lowest first.
DEFAULT_VALENCES = {"B": [3], "C": [4], "N": [3, 5], "O": [2], "P": [3, 5], "S": [2, 4, 6],
                    "F": [1], "Cl": [1], "Br": [1], "I": [1]}

BOND_SYMBOLS = ("-", "=", "#", "$", ":", "/", "\\")

# One token per match: bracket atom, two-letter organic atom, one-letter organic
# atom, bond symbol, branch, ring label, dot, or any other single character.
TOKEN_PATTERN = r"(\[[^\[\]]*\]|Cl|Br|[BCNOPSFIbcnops]|[-=#$:/\\()]|%[0-9]{2}|[0-9]|\.|(?s:.))"

BRACKET_PATTERN = (r"^\[([0-9]+)?(se|as|[A-Z][a-z]?|[bcnops])(@@|@)?(H([0-9]*))?"
                   r"([+-][0-9]*|\+\+|--)?\]$")


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in values)


def _sql_str(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_map(pairs) -> str:
    """A constant map: one look-up takes the place of a test for each key."""
    return f"map({', '.join(f'{_sql_str(k)}, {v}' for k, v in pairs)})"


# Common tokens first: a look-up compares keys in order.
_SHORT = [*"cC", *"12()ON=n", *ORGANIC, *BOND_SYMBOLS, *"()", ".", *"0123456789"]
_KINDS = {"(": "O", ")": "C", ".": "D"} | dict.fromkeys(ORGANIC, "A") | dict.fromkeys(BOND_SYMBOLS, "B") | dict.fromkeys("0123456789", "R")
_KIND = (f"coalesce(try_element_at({_sql_map((t, _sql_str(_KINDS[t])) for t in dict.fromkeys(_SHORT))}, t), "
         "IF(length(t) = 1, 'X', IF(substr(t, 1, 1) = '[', 'A', 'R')))")

# A real element, or an aromatic symbol, with everything else that a bracket atom may hold.
BRACKET_ATOM = BRACKET_PATTERN.replace("se|as|[A-Z][a-z]?|[bcnops]", "|".join(sorted([*ELEMENTS, *AROMATIC_BRACKET], key=len, reverse=True)))

# The fold. State: n atoms so far; p current atom (0 = none); st branch stack; b a
# bond symbol is pending; l kind of the last token; rl open ring labels; jd bonds
# (a * 2^32 + b); e error seen.
_INIT = """named_struct(
  'n', 0L, 'p', 0L, 'st', cast(array() as array<bigint>), 'b', false, 'l', '',
  'rl', cast(array() as array<struct<l:string,a:bigint>>), 'jd', cast(array() as array<bigint>), 'e', false)"""


def _state(**new: str) -> str:
    """The state after a token: fields that it does not change are handed on."""
    fields = {f: f"s.{f}" for f in ("n", "p", "st", "b", "l", "rl", "jd", "e")} | {"b": "false", "l": "k.k"} | new
    return f"named_struct({', '.join(f'{_sql_str(f)}, {v}' for f, v in fields.items())})"


def _bond(a: str, b: str) -> str:
    return f"{a} * 4294967296L + {b}"


def _step() -> str:
    """One branch per kind of token, the most common first, so that a token costs only what it changes."""
    unready = "s.p = 0 OR s.b"
    atom = _state(n="s.n + 1", p="s.n + 1", jd=f"IF(s.p > 0, concat(s.jd, array({_bond('s.p', '(s.n + 1)')})), s.jd)")
    opened = _state(rl="concat(s.rl, array(named_struct('l', k.t, 'a', s.p)))")
    closed = _state(rl="filter(s.rl, r -> r.l <> k.t)", jd=f"concat(s.jd, array({_bond('o.a', 's.p')}))",
                    e=f"o.a = s.p OR array_contains(s.jd, {_bond('least(o.a, s.p)', 'greatest(o.a, s.p)')})")
    ring = (f"IF(s.p = 0, {_state(e='true')}, transform(array(get(filter(s.rl, r -> r.l = k.t), 0)), "
            f"o -> IF(o IS NULL, {opened}, {closed}))[0])")
    return f"""(s, k) -> CASE WHEN s.e THEN s
      WHEN k.k = 'A' THEN {atom}
      WHEN k.k = 'R' THEN {ring}
      WHEN k.k = 'O' THEN {_state(st="concat(s.st, array(s.p))", e=unready)}
      WHEN k.k = 'C' THEN {_state(p="coalesce(get(s.st, size(s.st) - 1), 0L)", st="slice(s.st, 1, greatest(size(s.st) - 1, 0))",
                                  e="size(s.st) = 0 OR s.b OR s.l = 'O'")}
      WHEN k.k = 'B' THEN {_state(b="true", e=unready)}
      WHEN k.k = 'D' THEN {_state(p="0L", e=unready)}
      ELSE {_state(e="true")} END"""


def tokens_sql(text_sql: str) -> str:
    """Tokens of a SMILES text, each with its kind (A atom, B bond, O/C branch, R ring, D dot, X other)."""
    return f"transform(regexp_extract_all({text_sql}, {_sql_str(TOKEN_PATTERN)}, 0), t -> named_struct('t', t, 'k', {_KIND}))"


def valid_sql(tokens_col: str) -> str:
    """Whether a token array is a well-formed SMILES text."""
    return (f"forall({tokens_col}, k -> k.k <> 'X' AND (substr(k.t, 1, 1) <> '[' OR k.t RLIKE {_sql_str(BRACKET_ATOM)})) "
            f"AND aggregate({tokens_col}, {_INIT}, {_step()}, "
            "s -> NOT (s.e OR size(s.st) > 0 OR size(s.rl) > 0 OR s.b OR s.n = 0))")


def count_ends(ends: str, n: str) -> str:
    """How often each of the atoms 1 to `n` occurs in the array `ends`.

    The numbers 1 to n + 1 join the array, which is sorted: an atom's entries lie
    between the first place of its number and that of the next.
    """
    return (f"transform(array(sort_array(concat({ends}, sequence(1, {n} + 1)))), e -> transform(slice(sequence(1, {n} + 1), 1, {n}), "
            "i -> CAST(array_position(e, i + 1) - array_position(e, i) AS INT) - 1))[0]")
