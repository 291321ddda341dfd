"""Find personal data: four fixed patterns, and a linear-chain CRF for other ways of writing them.

The patterns are exact. The conditional random field labels runs of words that hold a digit or an
``@`` by the shapes of the words and the words around them, and adds numbers and addresses that
the patterns don't cover, such as a phone number without a country code. It is trained on the
small table below. Words without a digit or ``@`` can't carry a label, so runs are independent and
decoding them apart gives the same labels as decoding the whole text.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import map_slices

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, which the look-behind says without trying every digit.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKED = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")


def _emails(text: str) -> list[tuple[int, int]]:
    """Every ``@`` with the longest local part before it and a domain after it, from left to right."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        done = match.end() if match else at + 1
        if match:
            spans.append((start, done))
        at = text.find("@", done)
    return spans


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all pattern matches, by kind and then position."""
    found = [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        parts = (part.lstrip("0") for part in m[0].split("."))
        if all(len(part) <= 3 and int(part or "0") <= 255 for part in parts):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append(("card", m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_digits(m[0])) <= 15:
                found.append(("phone", m.start(), m.end()))
    return found


#: Invented sentences; ``[kind:...]`` marks what to find. Numbers without marks are there to be left alone.
LABELLED = """
call me at [phone:(017) 555-7713] after noon
my number is [phone:555-010-7713] thanks
phone [phone:020 7946 0958] or write
tel [phone:(030) 555 0199] between 9 and 5
reach us on [phone:555.010.4477] any day
mobile [phone:0170-5550123] is best
call [phone:(555) 010-2233] or [phone:(555) 010-2244] today
ring [phone:555 010 9821] at 10:30
fax [phone:(212) 555-0147] room 12
write to [email:anna@postbox] for help
mail [email:jo.meier@intranet] or ask desk 4
send it to [email:support@localhost] soon
contact [email:lee_99@mailserver] now
card [card:4111.1111.1111.1111] was charged 20.00
pay with [card:5500/0000/0000/0004] by 2024-05-01
visa [card:4012_8888_8888_1881] expires 09/27
the host [ip:2001:db8:0:1:1:1:1:1] is down
server [ip:fe80:0:0:0:202:b3ff:fe1e:8329] sent 15 packets
router [ip:2001:db8:85a3:0:0:8a2e:370:7334] version 4
licensed under version 2.0 of 2004
version 3. and 4.0. apply
on 2024-01-05 at 12:30 we met
page 123 of 456 in volume 7
it cost $12.50 or 1,200.00 in total
order 12345 shipped 3 items on 05/06/2023
token 9233A8ECF7C5B09FE5949719B6B82BC439E9329B expired
key a1b2c3d4e5f6 and id 0042-17
see section 4.1.2 and table 10
isbn 978-3-16-148410-0 was printed in 1999
the sum of 1 2 3 4 5 6 7 8 is 36
about 1000000 people and 50% of them
build 1.2.3-rc4 runs on x86_64
follow @anna and @joe99 there
room 12-14 opens 8.30 to 17.00
serial 4795522935961213 was scanned
lot 100-200-300 and part 77-1234
in 1990 1991 and 1992 it rained 365 days
""".strip().splitlines()

LABELS = ("", *(f"{part}{kind}" for kind in KINDS for part in ("B-", "I-")))


def _features(text: str, words: list[tuple[int, int]]) -> list[list[str]]:
    """Features of each marked word: its shape, its size in digits, and the words around it."""
    rows = []
    for start, end in words:
        word = text[start : min(end, start + 100)].strip(".,;!?")
        shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", word))
        digits = shape.count("9")
        short = re.sub(r"9+", "9", shape)
        before = text[max(0, start - 20) : start].split()[-1:] or [""]
        rows.append([
            "shape=" + shape[:24], "short=" + short[:24], f"digits={min(digits, 17)}", "before=" + before[0].lower(),
            f"at={word.count('@') * (1 + word.startswith('@'))}", f"colons={min(word.count(':'), 4)}",
        ])
    for i, row in enumerate(list(map(list, rows))):
        if i:
            rows[i].append("left " + rows[i - 1][1])
        if i + 1 < len(rows):
            rows[i].append("right " + row_next if (row_next := rows[i + 1][1]) else "right")
    return rows


def _runs(text: str) -> list[list[tuple[int, int]]]:
    """Marked words, together where only one space lies between them."""
    runs: list[list[tuple[int, int]]] = []
    for m in _MARKED.finditer(text):
        if runs and m.start() == runs[-1][-1][1] + 1 and text[m.start() - 1] == " ":
            runs[-1].append(m.span())
        else:
            runs.append([m.span()])
    return runs


_ALLOWED = np.array([[not b.startswith("I-") or a[2:] == b[2:] != "" for b in LABELS] for a in LABELS])
_BARRED = np.where(_ALLOWED, 0.0, -1e9)


class Crf:
    """Linear-chain conditional random field with a weight per feature and label and per label pair."""

    def __init__(self, names: list[str]):
        self.index = {name: i for i, name in enumerate(names)}
        self.emit = np.zeros((len(names) + 1, len(LABELS)))  # the last row, for unseen features, stays zero
        self.step = np.zeros((len(LABELS), len(LABELS)))

    def scores(self, rows: list[list[str]]) -> np.ndarray:
        ids = [[self.index.get(f, -1) for f in row] for row in rows]
        return np.add.reduceat(self.emit[[i for row in ids for i in row]], np.cumsum([0, *map(len, ids[:-1])]), axis=0)

    @classmethod
    def train(cls, sentences: list[str], rounds: int = 150, l2: float = 2e-3) -> Crf:
        """Maximise the likelihood of the labelled sentences by AdaGrad with forward-backward sums."""
        examples = []
        for sentence in sentences:
            text, marks = "", []
            for part in re.split(r"(\[\w+:[^\]]+\])", sentence):
                if part.startswith("["):
                    kind, _, part = part[1:-1].partition(":")
                    marks.append((kind, len(text), len(text) + len(part)))
                text += part
            for run in _runs(text):
                labels = [
                    next((LABELS.index(("B-" if a == s else "I-") + k) for k, s, e in marks if s <= a < e), 0) for a, _ in run
                ]
                examples.append((_features(text, run), labels))
        model = cls(sorted({f for rows, _ in examples for row in rows for f in row}))
        seen_emit, seen_step = np.full(model.emit.shape, 1e-6), np.full(model.step.shape, 1e-6)
        for _ in range(rounds):
            emit, step = -l2 * model.emit, -l2 * model.step
            for rows, labels in examples:
                node, pair = model._expected(model.scores(rows))
                for row, label, p in zip(rows, labels, node):
                    ids = [model.index[f] for f in row]
                    emit[ids] -= p
                    emit[ids, label] += 1
                step -= pair
                np.add.at(step, (labels[:-1], labels[1:]), 1)
            seen_emit += emit**2
            seen_step += step**2
            model.emit += 0.3 * emit / np.sqrt(seen_emit)
            model.step += 0.3 * step / np.sqrt(seen_step)
        model.emit[-1] = 0
        return model

    def _expected(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        step = self.step + _BARRED
        log_sum = lambda x, axis: x.max(axis) + np.log(np.exp(x - x.max(axis, keepdims=True)).sum(axis))
        ahead, behind = [scores[0] + _BARRED[0]], [np.zeros(len(LABELS))]
        for row in scores[1:]:
            ahead.append(row + log_sum(ahead[-1][:, None] + step, 0))
        for row in scores[:0:-1]:
            behind.append(log_sum(step + row + behind[-1], 1))
        behind.reverse()
        total = log_sum(ahead[-1], 0)
        pairs = [np.exp(ahead[i][:, None] + step + scores[i + 1] + behind[i + 1] - total) for i in range(len(scores) - 1)]
        return np.exp(np.array(ahead) + behind - total), np.sum(pairs, axis=0) if pairs else np.zeros_like(step)

    def decode(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Viterbi over many runs at once: ``scores`` has the words of all runs, one run after another."""
        order = np.argsort(-lengths, kind="stable")
        begins, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
        step = self.step + _BARRED
        best, came = scores[begins] + _BARRED[0], np.zeros(scores.shape, np.int8)
        for t in range(1, sizes[0] if len(sizes) else 0):
            n = np.searchsorted(-sizes, -t, side="left")  # runs longer than t words
            ways = best[:n, :, None] + step
            came[begins[:n] + t] = ways.argmax(1)
            best[:n] = ways.max(1) + scores[begins[:n] + t]
        labels, now = np.zeros(len(scores), np.int8), best.argmax(1)
        for t in range((sizes[0] if len(sizes) else 0) - 1, -1, -1):
            n = np.searchsorted(-sizes, -t, side="left")
            labels[begins[:n] + t] = now[:n]
            now[:n] = came[begins[:n] + t, now[:n]]
        return labels


@functools.cache
def default_model() -> Crf:
    return Crf.train(LABELLED)


def find_spans(texts: list[str], model: Crf) -> list[list[tuple[str, int, int, bool]]]:
    """For each text ``(kind, start, end, by pattern)``; the model adds spans only in words that no pattern matched."""
    found = [[(*span, True) for span in pattern_spans(t)] for t in texts]
    runs, rows = [], []
    for i, text in enumerate(texts):
        taken = sorted((a, b) for _, a, b, _ in found[i])
        for run in _runs(text):
            free: list[list[tuple[int, int]]] = [[]]
            for a, b in run:
                while taken and taken[0][1] <= a:
                    taken.pop(0)
                if not taken or taken[0][0] >= b:
                    free[-1].append((a, b))
                elif free[-1]:  # a matched value parts the words around it
                    free.append([])
            for part in filter(None, free):
                runs.append((i, part))
                rows += _features(text, part)
    if rows:
        labels = model.decode(model.scores(rows), np.array([len(run) for _, run in runs])).tolist()
        at = 0
        for i, run in runs:
            own: list[tuple[str, int, int, bool]] = []
            for (a, b), label in zip(run, labels[at : at + len(run)]):
                if label:
                    b = a + len(texts[i][a:b].rstrip(".,;!?"))
                    kind = LABELS[label][2:]
                    own.append((kind, own.pop()[1] if LABELS[label][0] == "I" else a, b, False))
            at += len(run)
            found[i] += own
    return [sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])) for spans in found]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id and ``spans``, an array of ``kind, start, end, by_pattern``.

    Positions are code points and ``end`` is exclusive; spans come by kind and then position. A null
    or empty text has no spans; null ids and repeated rows are kept; other columns are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(default_model())
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])

    def run(batch: pa.RecordBatch) -> list:
        spans = find_spans(pc.fill_null(batch.column(1), "").to_pylist(), model.value)
        return [batch.column(0), pa.array([[dict(zip(span.names, s)) for s in own] for own in spans], pa.list_(span))]

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    arrays = map_slices(
        rows, "text", run, [("id", id_type), ("spans", "array<struct<kind:string,start:int,end:int,by_pattern:boolean>>")]
    )
    return arrays.withColumnRenamed("id", id_col)
