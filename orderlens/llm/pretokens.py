"""Vectorised splitting of text into the pieces that byte-level BPE merges within.

The split pattern is the usual one for byte-level vocabularies::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

No regular expression runs here. Code points are looked up in a class array, and an automaton
with eight states says before which characters a piece begins. The automaton's transition
functions are closed under composition and composition is associative, so the states at all
positions come from a scan over function numbers in numpy instead of a loop over characters.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

import numpy as np

# Symbols: what the automaton reads. LAST marks white space followed by something else.
LETTER, ONE, TWO, NUMBER, OTHER, QUOTE, SPACE_LAST, SPACE, BLANK_LAST, BREAK = range(10)
# States: what the character before belongs to.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, IN_BLANKS, AFTER_QUOTE, IN_PAIR = range(8)

_IN_WHITE_SPACE = {*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000}
_BLOCK = 128


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a piece begins at the character read."""
    if symbol == BREAK:
        return CLOSED, True
    if symbol in (SPACE_LAST, BLANK_LAST):
        return (AFTER_SPACE if symbol == SPACE_LAST else CLOSED), True
    if symbol == SPACE:
        return IN_BLANKS, state != IN_BLANKS
    if state == IN_PAIR:
        return CLOSED, False
    if state == AFTER_QUOTE and symbol == ONE:
        return CLOSED, False
    if state == AFTER_QUOTE and symbol == TWO:
        return IN_PAIR, False
    kind = {NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, QUOTE: IN_OTHERS}.get(symbol, IN_LETTERS)
    joins = state == kind or state == AFTER_SPACE or (state == AFTER_QUOTE and kind == IN_OTHERS)
    if symbol == QUOTE and not joins:
        return AFTER_QUOTE, True
    return kind, not joins


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Function number of each symbol, composition table, state reached from each state, and piece starts."""
    first = [tuple(_step(s, symbol)[0] for s in range(8)) for symbol in range(10)]
    functions = list(dict.fromkeys([tuple(range(8)), *first]))
    for f in functions:  # grows while new compositions appear
        for g in first:
            composed = tuple(g[s] for s in f)
            if composed not in functions:
                functions.append(composed)
    number = {f: i for i, f in enumerate(functions)}
    compose = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint16)
    begins = np.array([[_step(s, symbol)[1] for symbol in range(10)] for s in range(8)])
    return np.array([number[f] for f in first], np.uint16), compose, np.array(functions, np.uint8), begins


@functools.cache
def _classes() -> np.ndarray:
    """The symbol of every code point when looked at alone."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter(
        (kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8
    )
    table[list(_IN_WHITE_SPACE)] = SPACE
    table[ord("'")] = QUOTE
    table[[ord(c) for c in "stmd"]] = ONE
    return table


def _symbols(points: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    symbols = _classes()[points]
    following = np.append(points[1:], 0)
    pairs = ((points == ord("r")) | (points == ord("v"))) & (following == ord("e"))
    symbols[pairs | ((points == ord("l")) & (following == ord("l")))] = TWO
    symbols[breaks] = BREAK
    blank = symbols == SPACE
    solid_next = np.append(~(blank | (symbols == BREAK))[1:], False)
    last = blank & solid_next
    symbols[last] = np.where(points[last] == 32, SPACE_LAST, BLANK_LAST)
    return symbols


def piece_starts(points: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Positions in ``points`` at which a piece begins; ``breaks`` are separators between texts."""
    if not len(points):
        return np.zeros(0, np.int64)
    of_symbol, compose, reached, begins = _tables()
    symbols = _symbols(points, breaks)
    rows = -(-len(symbols) // _BLOCK)
    functions = np.zeros(rows * _BLOCK, np.uint16)  # number 0 is the identity
    functions[: len(symbols)] = of_symbol[symbols]
    functions = np.ascontiguousarray(functions.reshape(rows, _BLOCK).T)
    size, flat = len(compose), compose.ravel()
    before = np.zeros_like(functions)  # composition of everything earlier in the same block
    for j in range(1, _BLOCK):
        before[j] = flat[before[j - 1].astype(np.int32) * size + functions[j - 1]]
    whole = flat[before[-1].astype(np.int32) * size + functions[-1]]
    shift = 1
    while shift < rows:  # inclusive scan over blocks
        whole[shift:] = flat[whole[:-shift].astype(np.int32) * size + whole[shift:]]
        shift *= 2
    entered = np.append(np.uint8(CLOSED), reached[whole[:-1], CLOSED])
    states = reached.ravel()[before.astype(np.int32) * 8 + entered].T.ravel()[: len(symbols)]
    return np.flatnonzero(begins.ravel()[states.astype(np.int32) * 10 + symbols])


def split(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """All pieces of all texts in order, and how many pieces each text has."""
    joined = "\n".join(texts)
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) for t in texts]) + np.arange(len(texts))
    breaks = ends[:-1]
    starts = piece_starts(points, breaks)
    inside = np.ones(len(starts), bool)
    inside[np.searchsorted(starts, breaks)] = False
    stops = np.append(starts[1:], len(joined))[inside]
    starts = starts[inside]
    pieces = [joined[a:b] for a, b in zip(starts.tolist(), stops.tolist())]
    return pieces, np.diff(np.searchsorted(starts, ends), prepend=0)
