"""Plain, single-process versions of corpus operators that tests compare results with."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

WHITE = "\x20\x09\x0A\x0B\x0C\x0D"


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def components(pairs, members) -> dict:
    """Smallest member reachable from each member."""
    low = {m: m for m in members}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def near_duplicates(docs: list[tuple[int, str | None]], size: int, percent: int = 80) -> Counter:
    """(id, set size, component) by comparing all sets that share a shingle."""
    sets = []
    for _, text in docs:
        w = words(text)
        sets.append(frozenset(" ".join(w[k:k + size]) for k in range(max(1, len(w) - size + 1))) if w else frozenset())
    lowest: dict = {}
    for (doc_id, _), own in zip(docs, sets, strict=True):
        lowest[own] = min(lowest.get(own, doc_id), doc_id)
    distinct, holders, pairs = [s for s in lowest if s], {}, []
    for k, own in enumerate(distinct):
        shared = Counter(j for shingle in own for j in holders.get(shingle, ()))
        pairs += [(k, j) for j, n in shared.items() if 100 * n >= percent * (len(own) + len(distinct[j]) - n)]
        for shingle in own:
            holders.setdefault(shingle, []).append(k)
    group = components(pairs, range(len(distinct)))
    least: dict = {}
    for k, own in enumerate(distinct):
        least[group[k]] = min(least.get(group[k], lowest[own]), lowest[own])
    found = {own: least[group[k]] for k, own in enumerate(distinct)}
    return Counter((doc_id, len(own), found.get(own, doc_id)) for (doc_id, _), own in zip(docs, sets, strict=True))


def cheapest_edits(letters: str) -> tuple[int, str]:
    """Cost and least audit of the edits that make a sound conversation, row by row over all states."""
    def inserted(best):
        for _ in range(3):
            for state, (cost, audit) in list(best.items()):
                after, option = (3 if state == 2 else 2), (cost + 5, audit + "I")
                best[after] = min(best.get(after, option), option)
        return best

    best = {0: (0, "")}
    for letter in letters:
        options = []
        for state, (cost, audit) in inserted(dict(best)).items():
            options.append((state, (cost + 2, audit + "D")))
            if letter != "x":
                after, extra = (3 if state == 2 else 2), 5 * letter.isupper()
                options.append((after, (cost + 1 + extra, audit + "R")))
                if letter.lower() == ("a" if state == 2 else "u"):
                    options.append((after, (cost + extra, audit + "K")))
                if letter.lower() == "s" and state == 0:
                    options.append((1, (cost + extra, audit + "K")))
        best = {state: min(label for s, label in options if s == state) for state, _ in options}
    return min(label for state, label in inserted(dict(best)).items() if state in (0, 3))


def tiling(doc: list[str], item: list[str], least: int) -> list[int]:
    """Lengths of the tiles of two word lists: the longest common run that overlaps no earlier one, again and again."""
    doc, item, found = list(doc), list(item), []
    while True:
        best = (0, 0, 0)
        for i in range(len(doc)):
            for j in range(len(item)):
                n = 0
                while i + n < len(doc) and j + n < len(item) and doc[i + n] is not None and doc[i + n] == item[j + n]:
                    n += 1
                best = min(best, (-n, i, j))
        n, i, j = -best[0], *best[1:]
        if n < max(1, least):
            return found
        found.append(n)
        doc[i:i + n] = [None] * n
        item[j:j + n] = [None] * n


def conversation_report(rows: list[tuple], conversations: set) -> Counter:
    """The repair report of (conv_id, turn, role, text) rows without null roles or texts."""
    found: Counter = Counter()
    for conv in conversations:
        own = sorted((r[1:] for r in rows if r[0] == conv), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
        seen, letters, faults = set(), "", Counter()
        for _, role, text in own:
            bare, initial = text.strip(WHITE), role[:1] if role[:1] in ("s", "u", "a") else "o"
            fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
            letters += "x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
            faults[fault] += 1
            seen.add((role, text))
        turns = {t for t, _, _ in own if t is not None}
        illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(own, own[1:], strict=False))
        cost, audit = cheapest_edits(letters)
        messages, row = [], iter(own)
        for edit in audit:
            role, text = (None, "") if edit == "I" else next(row)[1:]
            if edit != "D":
                other = "assistant" if messages and messages[-1].startswith("u") else "user"
                messages.append(f"{role if edit == 'K' else other}:{text}")
        found[conv, max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults["blank"], faults["duplicate"],
              faults["truncated"], illegal, cost, audit, sha256("\n".join(messages))] += 1
    return found


def merkle_proofs(rows: list[tuple], received: list[str | None]) -> Counter:
    """The manifest check of (doc_id, source, lang, n_chars, text) rows whose texts arrived as ``received``."""
    def leaf(*values):
        return sha256(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    def tree(digests):
        paths, covered = [[] for _ in digests], [[k] for k in range(len(digests))]
        while len(digests) > 1:
            runs = [range(k, min(k + 16, len(digests))) for k in range(0, len(digests), 16)]
            for run in runs:
                for node in run:
                    for k in covered[node]:
                        paths[k].append(("".join(digests[run[0]:node]), "".join(digests[node + 1:run[-1] + 1])))
            covered = [[k for node in run for k in covered[node]] for run in runs]
            digests = [sha256(*digests[run[0]:run[-1] + 1]) for run in runs]
        return digests[0], paths

    groups: dict = {}
    for k, row in enumerate(rows):
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(*row), k))
    ordered = [sorted(groups[s]) for s in sorted(groups, key=lambda s: (s is not None, (s or "").encode()))]
    trees = [tree([digest for _, _, digest, _ in group]) for group in ordered]
    root, upper = tree([subroot for subroot, _ in trees])
    found: Counter = Counter()
    for group, (subroot, paths), above in zip(ordered, trees, upper, strict=True):
        for (_, _, digest, k), path in zip(group, paths, strict=True):
            folded = leaf(*rows[k][:4], received[k])
            for before, after in path + above:
                folded = sha256(before, folded, after)
            proof = sha256(*(before + after for before, after in path + above))
            found[rows[k][0], digest, subroot, root, proof, folded, folded == root] += 1
    return found
