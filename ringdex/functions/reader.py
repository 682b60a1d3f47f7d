"""SMILES texts to flat arrays of atoms and bonds, many texts at a time.

Each text is read token by token; what its tokens mean is then looked up for all
texts at once. The rules are those of ringdex.functions.smiles.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

from ringdex.functions.graphs import CODES, Graphs
from ringdex.functions.smiles import AROMATIC_BRACKET, BOND_SYMBOLS, BRACKET_PATTERN, DEFAULT_VALENCES, ELEMENTS, ORGANIC, TOKEN_PATTERN

_TOKENS = re.compile(TOKEN_PATTERN).findall
_BRACKET = re.compile(BRACKET_PATTERN).match
_SYMBOLS = {s: i + 1 for i, s in enumerate(BOND_SYMBOLS)}  # 0 stands for an unmarked bond
_DOUBLE, _TRIPLE, _ANY, _UP, _DOWN = (_SYMBOLS[s] for s in "=#:/\\")
_KINDS = {"(": "O", ")": "C", ".": "D"} | dict.fromkeys(ORGANIC, "A") | dict.fromkeys(BOND_SYMBOLS, "B") | dict.fromkeys("0123456789", "R")
_REAL = {*ELEMENTS, *AROMATIC_BRACKET}
_LOWEST = np.array([DEFAULT_VALENCES.get(symbol, [0])[0] for symbol in ELEMENTS])
_CHARGES = {"": 0, "+": 1, "-": -1, "++": 2, "--": -2}


def _number(text: str) -> int:
    """A count, charge or isotope; one too large for the column counts as none."""
    return int(text) if -2**31 <= int(text) < 2**31 else 0


@lru_cache(1 << 14)
def atom(token: str) -> tuple | None:
    """Element code, aromatic, charge, isotope, chirality mark and hydrogens (-1: implied) of an atom token; None if malformed."""
    if token[0] != "[":
        return CODES[token.capitalize()], token.islower(), 0, 0, 0, -1
    found = _BRACKET(token)
    if not found or found[2] not in _REAL:
        return None
    isotope, symbol, mark, h, count, charge = found.groups("")
    return (CODES[symbol[0].upper() + symbol[1:]], symbol[0].islower(), _CHARGES[charge] if charge in _CHARGES else _number(charge),
            _number(isotope or "0"), len(mark), _number(count or "1") if h else 0)


def _read(text: str, atoms: list, bonds: list) -> bool:
    """Append the atoms and the bonds (six numbers each) of a text; False if it is not well-formed."""
    n = p = b = 0
    last, branches, labels, joined = "", [], {}, set()
    for i, t in enumerate(_TOKENS(text)):
        k = _KINDS.get(t) or ("A" if t[0] == "[" and len(t) > 1 else "R" if len(t) > 1 else "X")
        if k == "A":
            found = atom(t)
            if found is None:
                return False
            atoms.append(found)
            n += 1
            if p:
                bonds += (p, n, b, 0, i, -1)
                joined.add((p, n))
            p, b = n, 0
        elif k == "R":
            if not p:
                return False
            if t in labels:
                a, s, q = labels.pop(t)
                if a == p or (min(a, p), max(a, p)) in joined:
                    return False
                bonds += (a, p, s or b, not s, q, i)
                joined.add((a, p))
            else:
                labels[t] = p, b, i
            b = 0
        elif k == "C":
            if not branches or b or last == "O":
                return False
            p = branches.pop()
        elif k == "X" or not p or b:
            return False
        elif k == "O":
            branches.append(p)
        elif k == "B":
            b = _SYMBOLS[t]
        else:
            p = 0
        last = k
    return n > 0 and not (branches or labels or b)


def read(texts: list[str | None]) -> tuple[np.ndarray, dict, dict]:
    """Which texts are well-formed, and the atoms and bonds of those.

    Both hold `n`, the number for each text, and one array for each property.
    Bonds have ends a < b, order (4: aromatic), direction mark (1 /, 2 \\), whether the
    mark is written from the other end, the end written first, and the place where they are written at a and at b.
    """
    atoms, bonds, valid, n_atoms, n_bonds = [], [], [], [], []
    for text in texts:
        at, bd = len(atoms), len(bonds)
        ok = text is not None and _read(text, atoms, bonds)
        if not ok:
            del atoms[at:], bonds[bd:]
        valid.append(ok)
        n_atoms.append(len(atoms) - at)
        n_bonds.append((len(bonds) - bd) // 6)
    kinds = {}
    codes = np.array([kinds.setdefault(a, len(kinds)) for a in atoms], np.int64)
    el, ar, chg, iso, chi, h = (np.array(c)[codes] for c in zip(*(kinds or {(0, False, 0, 0, 0, 0): 0})))
    n_atoms, n_bonds = np.array(n_atoms, np.int64), np.array(n_bonds, np.int64)
    first, second, symbol, back, p1, p2 = np.array(bonds, np.int64).reshape(-1, 6).T
    start = np.repeat(np.cumsum(n_atoms) - n_atoms, n_bonds) - 1
    one, two = start + first, start + second
    order = np.select([symbol == _DOUBLE, symbol == _TRIPLE, ((symbol == 0) | (symbol == _ANY)) & ar[one] & ar[two]], [2, 3, 4], 1)
    weight = np.where(order == 4, 1, order)
    sums = (np.bincount(one, weight, len(el)) + np.bincount(two, weight, len(el))).astype(np.int64)
    implied = np.zeros(len(el), np.int64)
    for element, valences in DEFAULT_VALENCES.items():
        for v in reversed(valences):
            implied[(el == CODES[element]) & (sums <= v)] = v
    hydrogens = np.where(h >= 0, h, np.where(ar, np.maximum(_LOWEST[el] - sums - 1, 0), np.maximum(implied - sums, 0)))
    turned = first > second
    return np.array(valid, bool), {"n": n_atoms, "el": el, "ar": ar, "chg": chg, "iso": iso, "h": hydrogens, "chi": chi}, {
        "n": n_bonds, "a": np.minimum(first, second), "b": np.maximum(first, second), "order": order,
        "dir": np.select([symbol == _UP, symbol == _DOWN], [1, 2], 0), "back": back > 0,
        "first": first, "pa": np.where(turned, p2, p1), "pb": np.where(turned, p1, p2)}


def graphs(atoms: dict, bonds: dict) -> Graphs:
    """The texts' graphs; a direction mark written from the other end is turned over."""
    start = np.repeat(np.cumsum(atoms["n"]) - atoms["n"], bonds["n"]) - 1
    turned = bonds["back"] & (bonds["dir"] > 0)
    return Graphs(atoms["n"], bonds["n"], {k: atoms[k] for k in ("el", "ar", "chg", "iso", "h", "chi")},
                  {"a": bonds["a"] + start, "b": bonds["b"] + start, "o": bonds["order"], "d": np.where(turned, 3 - bonds["dir"], bonds["dir"]),
                   "f": bonds["first"] + start, "pa": bonds["pa"], "pb": bonds["pb"]})
