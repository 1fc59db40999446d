"""Column-name repair, done on the driver over the schema (never over data)."""

from __future__ import annotations

from collections.abc import Iterable


def clean_name(name: str) -> str:
    """Strip, turn newline, tab and underscore into a space, and title-case.

    Title case follows Python's ``str.title``: a cased letter after a character
    that is not a cased letter is upper case, every other cased letter lower case,
    so ``o'neil x2y`` becomes ``O'Neil X2Y``. Inner runs of spaces are kept.
    """
    s = name.strip()
    for ch in ("\n", "\t", "_"):
        s = s.replace(ch, " ")
    return s.title()


def unique_names(names: Iterable[str]) -> list[str]:
    """Left to right: a name whose lower-case form is free keeps it, else takes the
    smallest suffix ``_k`` (k = 1, 2, ...) whose lower-case form is free."""
    taken: set[str] = set()
    out: list[str] = []
    for name in names:
        candidate = name
        k = 0
        while candidate.lower() in taken:
            k += 1
            candidate = f"{name}_{k}"
        taken.add(candidate.lower())
        out.append(candidate)
    return out


def mangle_repeats(names: Iterable[str]) -> list[str]:
    """Header names as a default CSV reader gives them: an empty name becomes
    ``Unnamed: i`` (0-based position) and a repeat becomes ``name.1``, ``name.2``."""
    base = [n if n != "" else f"Unnamed: {i}" for i, n in enumerate(names)]
    counts: dict[str, int] = {}
    out: list[str] = []
    for col in base:
        cur = counts.get(col, 0)
        while cur > 0:
            counts[col] = cur + 1
            col = f"{col}.{cur}"
            cur = counts.get(col, 0)
        out.append(col)
        counts[col] = cur + 1
    return out
