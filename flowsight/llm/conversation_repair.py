"""Repair of conversations whose turns got lost, emptied, repeated, cut off or mislabelled.

A conversation may open with a system turn and then has user and assistant take turns, the
assistant last. The cheapest edits that bring it there are found turn by turn: for each role that the
repaired conversation may have reached, the best way there is kept as its audit, one letter per
edit (``K`` keep, ``R`` change the role, ``D`` delete, ``I`` insert an empty turn). Of equally cheap audits the
one that sorts first wins.

Audits are linked nodes that share what they have in common. Every node knows its
ancestors 1, 2, 4, ... edits back and a rolling hash of the letters up to it, so the first letter in which
two audits differ is found in a few jumps, however long they are. Two ways to one role at one turn
cost the same only if neither begins with the other, which is why the better one stays better.

Turns stream through in order. What all remaining audits agree on is settled and leaves memory,
so even a conversation with a large part of all turns is never held whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BASE, PRIME = 1_000_003, 2**61 - 1
SETTLE_TURNS, SETTLE_CHARACTERS = 1000, 4_000_000  # turns and their text held back before the common edits are settled
KNOWN_AUDITS = 100_000

# A turn's code: its role's initial plus 4 times its first fault.
OTHER, SYSTEM, USER, ASSISTANT = range(4)
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
START = OTHER  # before any turn
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
FOLLOWS = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
ROLE = {USER: "user", ASSISTANT: "assistant"}


class Audits:
    """Strings of edits as linked nodes; node 0 is the empty one."""

    def __init__(self) -> None:
        self.letter, self.size, self.hash, self.up = [""], [0], [0], [()]

    def extend(self, node: int, letter: str) -> int:
        ups, k = [node], 0
        while k < len(self.up[ups[k]]):
            ups.append(self.up[ups[k]][k])
            k += 1
        self.letter.append(letter)
        self.size.append(self.size[node] + 1)
        self.hash.append((self.hash[node] * BASE + ord(letter)) % PRIME)
        self.up.append(tuple(ups))
        return len(self.letter) - 1

    def cut(self, node: int, size: int) -> int:
        """The node of the first ``size`` letters."""
        while self.size[node] > size:
            node = self.up[node][(self.size[node] - size).bit_length() - 1]
        return node

    def text(self, node: int, after: int = 0) -> str:
        letters = []
        while self.size[node] > after:
            letters.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(letters))

    def same(self, a: int, b: int) -> bool:
        """Whether two strings of one length are equal: letter by letter, up to the node they share."""
        while a != b and self.letter[a] == self.letter[b]:
            a, b = self.up[a][0], self.up[b][0]
        return a == b

    def precedes(self, a: int, b: int) -> bool:
        size = min(self.size[a], self.size[b])
        x, y = self.cut(a, size), self.cut(b, size)
        if self.hash[x] == self.hash[y]:
            if self.same(x, y):
                return self.size[a] < self.size[b]
        else:
            for k in reversed(range(len(self.up[x]))):
                if k < len(self.up[x]) and self.hash[self.up[x][k]] != self.hash[self.up[y][k]]:
                    x, y = self.up[x][k], self.up[y][k]
            if self.letter[x] != self.letter[y] and self.same(self.up[x][0], self.up[y][0]):
                return self.letter[x] < self.letter[y]
        return self.text(a) < self.text(b)  # different strings had equal hashes

    def common(self, nodes: list[int]) -> int:
        """The longest node that all ``nodes`` go back to."""
        size = min(self.size[n] for n in nodes)
        nodes = [self.cut(n, size) for n in nodes]
        while len(set(nodes)) > 1:
            ups = [self.up[n] for n in nodes]
            k = next((k for k in reversed(range(len(ups[0]))) if len({up[k] for up in ups}) > 1), 0)
            nodes = [up[k] for up in ups]
        return nodes[0]


class Repair:
    """The cheapest edits of one conversation, fed with the codes of its turns."""

    def __init__(self) -> None:
        self.audits = Audits()
        self.best: dict[int, tuple[int, int]] = {}  # role reached last: (cost, audit)
        self._offer(self.best, START, 0, 0, "")
        self._insert(self.best)

    def _offer(self, best: dict, state: int, cost: int, node: int, letter: str) -> bool:
        old = best.get(state)
        if old and old[0] < cost:
            return False
        node = self.audits.extend(node, letter) if letter else node
        if old and old[0] == cost and not self.audits.precedes(node, old[1]):
            return False
        best[state] = cost, node
        return True

    def _insert(self, best: dict) -> None:
        """Add the ways that end with one or two inserted turns; more would only come back to a role."""
        changed = list(best)
        while changed:
            changed = [
                state for last in changed for state in NEXT[last]
                if state != SYSTEM and self._offer(best, state, best[last][0] + 2, best[last][1], "I")
            ]

    def feed(self, codes: bytes | bytearray) -> None:
        for code in codes:
            fault, role = divmod(code, 4)
            best: dict[int, tuple[int, int]] = {}
            for last, (cost, node) in self.best.items():
                self._offer(best, last, cost + 3, node, "D")
                if fault in (BLANK, DUPLICATE):
                    continue
                cost += fault == TRUNCATED
                for state in NEXT[last]:
                    if state == role:
                        self._offer(best, state, cost, node, "K")
                    elif state != SYSTEM:
                        self._offer(best, state, cost + 2, node, "R")
            self._insert(best)
            # Whatever may follow an opening may also follow an assistant, once a later system turn is deleted.
            if ASSISTANT in best:
                limit = best[ASSISTANT][0]
                best = {state: way for state, way in best.items() if way[0] <= limit + 3 * (state != SYSTEM)}
            self.best = best

    def settle(self) -> str:
        """Cut off and return the edits that all remaining audits begin with."""
        shared = self.audits.common([node for _, node in self.best.values()])
        start, old, places = self.audits.size[shared], self.audits, {}
        settled = old.text(shared)
        self.audits = Audits()
        for state, (cost, node) in self.best.items():
            at = 0
            for letter in old.text(node, start):
                if (at, letter) not in places:
                    places[at, letter] = self.audits.extend(at, letter)
                at = places[at, letter]
            self.best[state] = cost, at
        return settled

    def finish(self) -> tuple[int, str]:
        """Cost and the edits not settled before."""
        ends = [self.best[state] for state in (START, ASSISTANT) if state in self.best]
        cost = min(cost for cost, _ in ends)
        nodes = [node for c, node in ends if c == cost]
        node = nodes[0] if len(nodes) == 1 or self.audits.precedes(nodes[0], nodes[1]) else nodes[1]
        return cost, self.audits.text(node)


class _Conversation:
    """The turns of one conversation as they stream by; repaired ones go to ``emit``, in order."""

    def __init__(self, key: object, emit: Callable[[str, str], None]) -> None:
        self.key, self.emit = key, emit
        self.codes, self.turns, self.characters = bytearray(), [], 0
        self.repair: Repair | None = None
        self.audit: list[str] = []
        self.last = START
        self.faults, self.illegal, self.before = [0] * 4, 0, None
        self.first_turn, self.last_turn, self.distinct = None, None, 0

    def add(self, turn: int | None, role: str, text: str, code: int, copies: int) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.distinct = turn, self.distinct + 1
        fault, initial = divmod(code, 4)
        again = 4 * (BLANK if fault == BLANK else DUPLICATE) + initial
        self.illegal += (self.before is not None and (self.before, initial) not in FOLLOWS) + copies - 1
        self.before = initial
        for n in range(copies):
            self.faults[(again if n else code) // 4] += 1
            self.codes.append(again if n else code)
            self.turns.append((role, text) if not n and fault in (SOUND, TRUNCATED) else None)
            if len(self.turns) >= SETTLE_TURNS:
                self._settle()
        self.characters += len(text)
        if self.characters >= SETTLE_CHARACTERS:
            self._settle()

    def _settle(self) -> None:
        self.repair = self.repair or Repair()
        self.repair.feed(self.codes)
        self.codes.clear()
        self._apply(self.repair.settle())

    def _apply(self, edits: str) -> None:
        """Emit what the edits make of the turns held back; the turns that they cover are let go."""
        self.audit.append(edits)
        at = 0
        for edit in edits:
            role, text = "", ""
            if edit != "I":
                at += 1
                if edit == "D":
                    continue
                role, text = self.turns[at - 1]
            if edit == "K":
                self.last = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
            else:
                self.last = ASSISTANT if self.last == USER else USER
                role = ROLE[self.last]
            self.emit(role, text)
        del self.turns[:at]
        self.characters = sum(len(turn[1]) for turn in self.turns if turn)

    def close(self, known: dict[bytes, tuple[int, str]]) -> tuple:
        """(gaps, blank, duplicate, truncated, illegal, cost, audit). ``known`` has the edits of earlier
        conversations with the same codes."""
        codes = bytes(self.codes)
        if self.repair or codes not in known:
            repair = self.repair or Repair()
            repair.feed(codes)
            found = repair.finish()
            if not self.repair and len(known) < KNOWN_AUDITS:
                known[codes] = found
        else:
            found = known[codes]
        self._apply(found[1])
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.distinct
        return gaps, *self.faults[1:], self.illegal, found[0], "".join(self.audit)


def _code() -> Column:
    """Code of a turn from its ``role``, ``text`` and ``nth``, its place among equal turns."""
    initial = F.element_at(F.create_map(*[F.lit(v) for pair in (("s", SYSTEM), ("u", USER), ("a", ASSISTANT)) for v in pair]), F.substring("role", 1, 1))
    said = F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     "))
    fault = F.when(said == "", BLANK).when(F.col("nth") > 1, DUPLICATE).when(~F.right(said, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    return F.coalesce(initial, F.lit(OTHER)) + 4 * fault


def _ordered(turns: DataFrame, key: str) -> DataFrame:
    """Turns with their codes, each conversation in one piece and in order. Equal turns are merged
    and counted before they are brought together."""
    filled = [F.coalesce(F.col(name), F.lit(" ")).alias(name) for name in ("role", "text")]
    merged = turns.select(F.col(f"`{key}`").alias("key"), F.col("turn").cast("long").alias("turn"), *filled).groupBy("key", "turn", "role", "text").agg(F.count("*").alias("copies"))
    equal = Window.partitionBy("key", "role", "text").orderBy("turn")
    placed = merged.repartition("key").withColumn("nth", F.row_number().over(equal))
    return placed.select("key", "turn", "role", "text", _code().alias("code"), "copies").sortWithinPartitions("key", "turn", "role", "text")


def _stream(batches: Iterator[pd.DataFrame], start: Callable[[object], _Conversation]) -> Iterator[tuple[_Conversation, bool]]:
    """Each conversation once after every batch that it goes on in (False) and once when it has ended (True)."""
    current = None
    for batch in batches:
        turns = [None if pd.isna(t) else int(t) for t in batch["turn"]]
        for key, turn, role, text, code, copies in zip(batch["key"], turns, batch["role"], batch["text"], batch["code"], batch["copies"]):
            key = None if pd.isna(key) else key
            if current is None or key != current.key:
                if current is not None:
                    yield current, True
                current = start(key)
            current.add(turn, role, text, code, copies)
        if current is not None:
            yield current, False
    if current is not None:
        yield current, True


def audit_conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per value of ``key``: missing turn numbers (``gaps``), turns by first fault (``blank``,
    ``duplicate``, ``truncated``), neighbours whose roles may not meet (``illegal``), ``cost`` and ``audit`` of the
    repair, and ``repaired_sha256`` of the repaired turns as lines ``role:text``.

    Reads columns ``turn``, ``role`` and ``text``; others are ignored. A null role or text counts as one blank.
    Turns without a number come first; those with one number follow by role, then text. Rows without
    a key make one conversation. An empty table gives no rows.
    """
    result = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[bytes, tuple[int, str]] = {}
        rows: list[tuple] = []

        def start(found: object) -> _Conversation:
            digest, lines = hashlib.sha256(), 0

            def emit(role: str, text: str) -> None:
                nonlocal lines
                digest.update((("\n" if lines else "") + f"{role}:{text}").encode("utf-8", "surrogatepass"))
                lines += 1

            conversation = _Conversation(found, emit)
            conversation.digest = digest
            return conversation

        for conversation, ended in _stream(batches, start):
            if ended:
                rows.append((conversation.key, *conversation.close(known), conversation.digest.hexdigest()))
            elif len(rows) > 1000:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        yield pd.DataFrame(rows, columns=names)

    names = [key] + [part.split()[0] for part in result.split(", ")]
    return _ordered(turns, key).mapInPandas(audit, f"`{key}` {turns.schema[key].dataType.simpleString()}, {result}")


def repair_conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """The repaired conversations as rows ``key``, ``turn`` (from 1), ``role`` and ``text``, by the rules of ``audit_conversations``."""

    def repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[bytes, tuple[int, str]] = {}
        rows: list[tuple] = []

        def start(found: object) -> _Conversation:
            count = 0

            def emit(role: str, text: str) -> None:
                nonlocal count
                count += 1
                rows.append((found, count, role, text))

            return _Conversation(found, emit)

        for conversation, ended in _stream(batches, start):
            if ended:
                conversation.close(known)
            elif rows:
                yield pd.DataFrame(rows, columns=[key, "turn", "role", "text"])
                rows.clear()
        yield pd.DataFrame(rows, columns=[key, "turn", "role", "text"])

    return _ordered(turns, key).mapInPandas(repaired, f"`{key}` {turns.schema[key].dataType.simpleString()}, turn long, role string, text string")
