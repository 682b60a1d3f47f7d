"""Plain-Python restatements of the structure-text rules, used only to check the Spark jobs."""

from __future__ import annotations

import re
from collections import Counter

ELEMENTS = set("""H He Li Be B C N O F Ne Na Mg Al Si P S Cl Ar K Ca Sc Ti V Cr Mn Fe Co Ni Cu Zn Ga Ge As Se Br Kr Rb Sr
    Y Zr Nb Mo Tc Ru Rh Pd Ag Cd In Sn Sb Te I Xe Cs Ba La Ce Pr Nd Pm Sm Eu Gd Tb Dy Ho Er Tm Yb Lu Hf Ta W Re Os Ir Pt
    Au Hg Tl Pb Bi Po At Rn Fr Ra Ac Th Pa U Np Pu Am Cm Bk Cf Es Fm Md No Lr Rf Db Sg Bh Hs Mt Ds Rg Cn Nh Fl Mc Lv Ts
    Og""".split())
DEFAULT_VALENCES = {"B": [3], "C": [4], "N": [3, 5], "O": [2], "P": [3, 5], "S": [2, 4, 6], "F": [1], "Cl": [1],
                    "Br": [1], "I": [1]}

ORGANIC = {"B", "C", "N", "O", "P", "S", "F", "Cl", "Br", "I", "b", "c", "n", "o", "p", "s"}
AROM = {"b", "c", "n", "o", "p", "s", "se", "as"}
BRACKET = re.compile(r"\[([0-9]+)?(se|as|[A-Z][a-z]?|[bcnops])(@@|@)?(H([0-9]*))?([+-][0-9]*|\+\+|--)?\]\Z")


def tokenize(s):
    out, i = [], 0
    while i < len(s):
        ch = s[i]
        if ch == "[":
            j = s.find("]", i)
            k = s.find("[", i + 1)
            if j < 0 or (0 <= k < j):
                out.append(("X", ch)); i += 1; continue
            out.append(("A", s[i:j + 1])); i = j + 1; continue
        if s[i:i + 2] in ("Cl", "Br"):
            out.append(("A", s[i:i + 2])); i += 2; continue
        if ch in "BCNOPSFIbcnops":
            out.append(("A", ch))
        elif ch in "-=#$:/\\":
            out.append(("B", ch))
        elif ch in "()":
            out.append((ch, ch))
        elif ch == ".":
            out.append((".", ch))
        elif ch.isdigit() and ch.isascii():
            out.append(("R", ch))
        elif ch == "%" and len(s) > i + 2 and s[i + 1:i + 3].isdigit() and s[i + 1:i + 3].isascii():
            out.append(("R", s[i:i + 3])); i += 3; continue
        else:
            out.append(("X", ch))
        i += 1
    return out


def atom_info(tok):
    if tok[0] != "[":
        return dict(el=tok[0].upper() + tok[1:], ar=tok[0].islower(), iso=0, chi=0, hb=None, chg=0, ok=True)
    m = BRACKET.match(tok)
    if not m:
        return dict(ok=False)
    sym = m.group(2)
    ok = sym in ELEMENTS or sym in AROM
    chg = m.group(6) or ""
    c = {"": 0, "+": 1, "-": -1, "++": 2, "--": -2}.get(chg)
    if c is None:
        c = int(chg)
    h = m.group(4)
    hb = 0 if not h else (1 if h == "H" else int(h[1:]))
    return dict(el=sym[0].upper() + sym[1:], ar=sym[0].islower(), iso=int(m.group(1) or 0),
                chi={"@": 1, "@@": 2}.get(m.group(3), 0), hb=hb, chg=c, ok=ok)


def parse(s):
    """(atoms, bonds) or None when invalid. Bonds: (a, b, symbol)."""
    if s is None:
        return None
    toks = tokenize(s)
    if ("(", "(") in toks and any(a[0] == "(" and b[0] == ")" for a, b in zip(toks, toks[1:])):
        return None  # an empty branch
    atoms, bonds, stack, rings = [], [], [], {}
    prev, bond = 0, ""
    for kind, t in toks:
        if kind == "A":
            info = atom_info(t)
            if not info["ok"]:
                return None
            atoms.append(info)
            if prev:
                bonds.append((prev, len(atoms), bond))
            prev, bond = len(atoms), ""
        elif kind == "B":
            if not prev or bond:
                return None
            bond = t
        elif kind == "(":
            if not prev or bond:
                return None
            stack.append(prev)
        elif kind == ")":
            if not stack or bond:
                return None
            prev = stack.pop()
        elif kind == ".":
            if not prev or bond:
                return None
            prev = 0
        elif kind == "R":
            if not prev:
                return None
            if t in rings:
                a, sym = rings.pop(t)
                if a == prev or any({a, prev} == {x, y} for x, y, _ in bonds):
                    return None
                bonds.append((a, prev, sym or bond))
            else:
                rings[t] = (prev, bond)
            bond = ""
        else:
            return None
    if stack or rings or bond or not atoms:
        return None
    return atoms, bonds


def bond_order(atoms, b):
    a, c, sym = b
    if sym == "=":
        return 2
    if sym == "#":
        return 3
    if sym in ("", ":") and atoms[a - 1]["ar"] and atoms[c - 1]["ar"]:
        return 4
    return 1


def hydrogens(atoms, bonds):
    v = [0] * len(atoms)
    for b in bonds:
        o = bond_order(atoms, b)
        w = o if o in (2, 3) else 1
        v[b[0] - 1] += w
        v[b[1] - 1] += w
    out = []
    for i, a in enumerate(atoms):
        if a["hb"] is not None:
            out.append(a["hb"]); continue
        vals = DEFAULT_VALENCES.get(a["el"], [])
        if a["ar"]:
            out.append(max((vals[0] if vals else 0) - v[i] - 1, 0))
        else:
            ok = [x for x in vals if x >= v[i]]
            out.append(ok[0] - v[i] if ok else 0)
    return out


def formula(s):
    p = parse(s)
    if p is None:
        return None
    atoms, bonds = p
    c = Counter(a["el"] for a in atoms)
    c["H"] += sum(hydrogens(atoms, bonds))
    c = {k: n for k, n in c.items() if n > 0}
    if "C" in c:
        order = ["C"] + (["H"] if "H" in c else []) + sorted(k for k in c if k not in ("C", "H"))
    else:
        order = sorted(c)
    return "".join(k + ("" if c[k] == 1 else str(c[k])) for k in order)


def size_row(s):
    atoms, bonds = parse(s)
    n = len(atoms)
    adj = {i: set() for i in range(1, n + 1)}
    for a, b, _ in bonds:
        adj[a].add(b); adj[b].add(a)

    def comps(edges):
        parent = list(range(n + 1))

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x
        for a, b in edges:
            parent[find(a)] = find(b)
        return find

    find = comps([(a, b) for a, b, _ in bonds])
    ncomp = len({find(i) for i in range(1, n + 1)})

    def on_cycle(e):
        a, b = e
        rest = [(x, y) for x, y, _ in bonds if (x, y) != (a, b)]
        f = comps(rest)
        return f(a) == f(b)
    ring_bonds = [(a, b) for a, b, _ in bonds if on_cycle((a, b))]
    fr = comps(ring_bonds)
    ring_atoms = {x for e in ring_bonds for x in e}
    return dict(heavy_atoms=sum(a["el"] != "H" for a in atoms), bonds=len(bonds), components=ncomp,
                rings=len(bonds) - n + ncomp, ring_systems=len({fr(x) for x in ring_atoms}),
                net_charge=sum(a["chg"] for a in atoms), stereo_centres=sum(a["chi"] > 0 for a in atoms),
                text_length=len(s))


NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\Z")


def molfile_status(text):
    if text is None:
        return "missing", None, None
    lines = [l[:-1] if l.endswith("\r") else l for l in text.split("\n")]
    if len(lines) < 4 or "V2000" not in lines[3]:
        return "invalid", None, None
    f1, f2 = lines[3][0:3].strip(), lines[3][3:6].strip()
    if not (re.fullmatch(r"[0-9]+", f1) and re.fullmatch(r"[0-9]+", f2)):
        return "invalid", None, None
    n, m = int(f1), int(f2)
    if len(lines) < 4 + n + m:
        return "invalid", None, None
    for l in lines[4:4 + n]:
        if not all(NUM.match(l[s:s + 10].strip()) for s in (0, 10, 20)) or l[31:34].strip() not in ELEMENTS:
            return "invalid", None, None
    for l in lines[4 + n:4 + n + m]:
        a, b = l[0:3].strip(), l[3:6].strip()
        if not (a.isdigit() and b.isdigit() and 1 <= int(a) <= n and 1 <= int(b) <= n):
            return "invalid", None, None
    if "M  END" not in lines[4 + n + m:]:
        return "invalid", None, None
    return "ok", n, m


def parse_marks(text):
    """(atom texts, bonds, neighbours): bonds are (a, b, symbol as seen from a); neighbours stand in written order,
    0 for a written hydrogen. For valid texts."""
    atoms, bonds, around, stack, rings, prev, bond = [], [], {}, [], {}, 0, ""
    for kind, t in tokenize(text):
        if kind == "A":
            atoms.append(t)
            now = len(atoms)
            around[now] = [prev] if prev else []
            if prev:
                bonds.append((prev, now, bond))
                around[prev].append(now)
            if t[0] == "[" and atom_info(t)["hb"]:
                around[now].append(0)
            prev, bond = now, ""
        elif kind == "B":
            bond = t
        elif kind == "(":
            stack.append(prev)
        elif kind == ")":
            prev = stack.pop()
        elif kind == ".":
            prev = 0
        elif t in rings:
            a, symbol, place = rings.pop(t)
            bonds.append((a, prev, symbol) if symbol or not bond else (prev, a, bond))
            around[a][place] = prev
            around[prev].append(a)
            bond = ""
        else:
            rings[t] = prev, bond, len(around[prev])
            around[prev].append(None)
            bond = ""
    return atoms, bonds, around
