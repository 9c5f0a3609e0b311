"""Plain-Python versions of what the operators compute, for small tables."""

import hashlib
import heapq
import re
from collections import Counter, defaultdict


def rule_counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def phrase_places(text, phrases):
    held, at, labels = words(text), [], set()
    for phrase, label in phrases.items():
        wanted = phrase.split()
        found = [i for i in range(len(held)) if held[i : i + len(wanted)] == wanted]
        at += found
        labels |= {label} if found else set()
    return len(held), len(at), min(at, default=None), max(at, default=None), sorted(labels)


def runs(text, k=5):
    held = words(text)
    return Counter(tuple(held[i : i + k]) for i in range(max(1, len(held) - k + 1))) if held else Counter()


def classes(nodes, links):
    """Smallest member of each node's group."""
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def repeated_bytes(texts, span):
    """For each text, whether each byte lies in a string of ``span`` bytes that also starts elsewhere."""
    places = defaultdict(int)
    for t in texts:
        for i in range(len(t) - span + 1):
            places[t[i : i + span]] += 1
    out = []
    for t in texts:
        covered = [False] * len(t)
        for i in range(len(t) - span + 1):
            if places[t[i : i + span]] > 1:
                covered[i : i + span] = [True] * span
        out.append(covered)
    return out


def trie(conversations):
    """Rows of the prefix trie of ``{conv_id: [(role, text), ...]}``, children counted one by one."""
    members, children = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    saved, leaves, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = len(re.findall("[^\x20\x09-\x0d]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * own + sum(saved[k] for k in children[node])
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        rows.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children[node]),
                     leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def cheapest_repair(turns):
    """Cost, audit and result for ``[(role, fault), ...]``, by trying edits turn by turn.

    Follows the cheapest (cost, audit) to each state; audits of equal length at one state compare letter by letter.
    """
    following = {"": "u", "s": "u", "u": "a", "a": "u"}
    best, names = None, {"u": "user", "a": "assistant"}
    queue = [(0, "", "", 0, ())]
    done = {}
    while queue:
        cost, audit, state, at, result = heapq.heappop(queue)
        if best and cost > best[0]:
            break
        if done.setdefault((state, at, cost), audit) < audit:
            continue
        if at == len(turns) and state in ("", "a") and (best is None or (cost, audit) < best[:2]):
            best = cost, audit, result
        after = following[state]
        heapq.heappush(queue, (cost + 2, audit + "I", after, at, (*result, (None, names[after]))))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(queue, (cost + 3, audit + "D", state, at + 1, result))
            if fault in (None, "truncated"):
                late = int(fault == "truncated")
                heapq.heappush(queue, (cost + 2 + late, audit + "R", after, at + 1, (*result, (at, names[after]))))
                if role[:1] == after or (role[:1] == "s" and state == ""):
                    heapq.heappush(queue, (cost + late, audit + "K", role[:1], at + 1, (*result, (at, role))))
    return best


def repaired(rows):
    """The report and repaired lines of ``[(turn, role, text), ...]`` in order."""
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    cost, audit, result = cheapest_repair([(r[1], f) for r, f in zip(rows, faults)])
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    lines = "\n".join(f"{role}:{'' if at is None else rows[at][2]}" for at, role in result)
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest()
