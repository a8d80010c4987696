"""Suffix arrays of byte strings by induced sorting, and their permuted common prefixes."""

from __future__ import annotations

import numpy as np


def _smaller(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the next one. The last symbol must be the only 0."""
    n = len(text)
    rise = np.append(text[:-1] < text[1:], True)
    differs = np.append(text[:-1] != text[1:], True)
    following = np.minimum.accumulate(np.where(differs, np.arange(n), n)[::-1])[::-1]
    return rise[following]


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sorts all suffixes, given the leftmost-smaller ones in order. Every symbol's bucket is filled
    from suffixes that are already in place: larger ones upwards, then smaller ones downwards."""
    n, starts = len(text), np.concatenate([[0], ends[:-1]])
    array = np.zeros(n, np.int64)
    seed_ends = np.cumsum(np.bincount(text[seeds], minlength=len(ends)))

    def place(found, heads, upward):
        """Puts each preceding suffix of the wanted kind next in its bucket."""
        before = found[found > 0] - 1
        before = before[smaller[before] != upward]
        symbols = text[before]
        order = np.argsort(symbols, kind="stable")
        symbols = symbols[order]
        first = np.searchsorted(symbols, symbols)
        step = np.arange(len(order)) - first
        array[heads[symbols] + step if upward else heads[symbols] - 1 - step] = before[order]
        np.add.at(heads, symbols[first == np.arange(len(order))],
                  np.diff(np.append(np.flatnonzero(step == 0), len(order))) * (1 if upward else -1))

    present = np.flatnonzero(ends > starts).tolist()
    heads = starts.copy()
    for c in present:
        done = starts[c]
        while done < heads[c]:
            done, found = heads[c], array[done:heads[c]]
            place(found, heads, True)
        place(seeds[seed_ends[c - 1] if c else 0:seed_ends[c]], heads, True)
    filled, heads = heads, ends.copy()
    for c in reversed(present):
        done = ends[c]
        while done > heads[c]:
            done, found = heads[c], array[heads[c]:done][::-1]
            place(found, heads, False)
        place(array[starts[c]:filled[c]][::-1], heads, False)
    array[0] = n - 1
    return array


def _by_name(places: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Sorts ``places`` by their names, 16 bits at a time; equal names keep their order."""
    for shift in range(0, max(1, int(names.max(initial=0)).bit_length()), 16):
        places = places[np.argsort((names[places] >> shift).astype(np.uint16), kind="stable")]
    return places


def _ranks(names: np.ndarray, depth: int) -> np.ndarray:
    """The order of the suffixes of ``names``, by at least ``depth`` names: pairs of names are named
    again, then pairs of these, until all differ or no name tells more than before."""
    n, known, different = len(names), 1, int(names.max()) + 1
    order = _by_name(np.arange(n), names)
    while known < depth and different < n:
        # In the order of their second halves: those without one, then the places before each known one.
        order = _by_name(np.concatenate([np.arange(max(0, n - known), n), order[order >= known] - known]), names)
        second = np.append(names, np.full(known, -1))[order + known]
        first = names[order]
        new = np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))
        names = np.empty_like(names)
        names[order] = np.cumsum(new) - 1
        before, different, known = different, int(new.sum()), 2 * known
        if different == before:
            break
    return order


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """The positions of ``data`` (bytes) ordered by the suffixes that begin there. Suffixes that agree
    in more than ``depth`` bytes may stand in any order."""
    text = np.append(data.astype(np.int16) + 1, 0)
    smaller = _smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    ends = np.cumsum(np.bincount(text, minlength=257))
    by_symbol = leftmost[np.argsort(text[leftmost], kind="stable")]
    array = _induce(text, smaller, by_symbol, ends)
    if len(leftmost) > 1:
        # The pass above has put the substrings between leftmost-smaller suffixes in order: name them.
        index = np.full(len(text), -1)
        index[leftmost] = np.arange(len(leftmost))
        order = index[array]
        order = order[order >= 0]
        length = np.diff(np.append(leftmost, len(text) - 1)) + 1
        a, b = order[:-1], order[1:]
        same = length[a] == length[b]
        live, step = np.flatnonzero(same), 0
        while len(live):
            equal = text[leftmost[a[live]] + step] == text[leftmost[b[live]] + step]
            same[live[~equal]] = False
            step += 1
            live = live[equal]
            live = live[length[a[live]] > step]
        names = np.empty(len(leftmost), np.int64)
        names[order] = np.concatenate([[0], np.cumsum(~same)])
        # Leftmost-smaller suffixes begin at least two bytes apart.
        array = _induce(text, smaller, leftmost[_ranks(names, depth // 2 + 1)], ends)
    return array[1:]


def common_prefixes(data: np.ndarray, array: np.ndarray, most: int) -> np.ndarray:
    """For every position, how many bytes its suffix shares with the one before it in the array, or
    ``most`` if there are more.

    If the bytes before both suffixes agree as well, the number is one less than at the position
    before; only the others are compared.
    """
    n = len(data)
    before = np.full(n, -1)
    before[array[1:]] = array[:-1]
    here = np.arange(n)
    follows = (here > 0) & (before > 0)
    follows[follows] = data[here[follows] - 1] == data[before[follows] - 1]
    follows &= np.append(True, before[:-1] == before[1:] - 1)
    heads = np.flatnonzero(~follows)
    shared = np.zeros(len(heads), np.int64)
    padded = np.append(data, np.zeros(8, np.uint8)).tobytes()
    words = np.ndarray((n + 1,), "<u8", padded, strides=(1,))
    runs = np.diff(np.append(heads, n)) + most
    live = np.flatnonzero(before[heads] >= 0)
    while len(live):
        left, right = heads[live] + shared[live], before[heads[live]] + shared[live]
        inside = (np.maximum(left, right) < n) & (shared[live] < runs[live])
        live, left, right = live[inside], left[inside], right[inside]
        differ = words[left] ^ words[right]
        low = differ & (~differ + np.uint64(1))
        got = np.where(differ == 0, 8, np.bitwise_count(low - np.uint64(1)) // 8)
        shared[live] += np.minimum(got, n - np.maximum(left, right))
        live = live[got == 8]
    head = np.cumsum(~follows) - 1
    return np.minimum(np.maximum(shared[head] - (here - heads[head]), 0), most)
