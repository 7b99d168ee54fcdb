"""Personal data in documents: patterns, and a conditional random field for what they miss.

E-mail addresses, IP addresses, card and phone numbers in their usual forms are
found by patterns and checks. A linear-chain conditional random field over the
shapes of words adds unusual forms, such as phone numbers without a country
code. It is trained on the small labelled table below. A word without a digit or
an at sign can only be other text, so the chain is decoded between such words,
for all documents of a batch at once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from keyflow.llm.documents import documents
from keyflow.llm.hashing import slices

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)

#: Made-up lines; each marked word or run of words is [kind|words].
LABELLED = (
    "call [phone|(407) 555-7710] today", "phone [phone|555-1352] now", "tel [phone|+1 (132) 555-1352] or mail",
    "ring [phone|(020) 7946 0958] after 9", "fax [phone|407-555-0199] here", "reach me at [phone|407.555.0147] please",
    "or [phone|+44 20 7946 0958] then", "mobile [phone|+1 (714) 555-9345] only", "number [phone|(714) 555-0100] is mine",
    "call [phone|714-555-0133] or [phone|714-555-0134] soon", "dial [phone|+49 30 901820] first",
    "write to [email|ann.lee@mail6.example.com] soon", "mail [email|root@localhost] about it", "ask [email|bo@example.org] or",
    "from [email|kim_77@mail.example.net] to [email|lu@example.com] on", "contact [email|admin@intranet] for help",
    "host [ip|248.40.198.62] is up", "at [ip|10.0.0.7:8080] it runs", "from [ip|192.0.2.1] to [ip|192.0.2.77] only",
    "ping [ip|198.51.100.4] first", "server [ip|203.0.113.9:22] answered",
    "card [card|4928819459423830] expired", "pay with [card|4111 1111 1111 1111] now", "card [card|4111-1111-1111-1111] is lost",
    "visa [card|5500 0000 0000 0004] was used", "charged [card|2390409500648960] twice",
    "in 2024 we sold 300 units", "version 3.0 of the tool", "chapter 12 section 4.2.1 ends", "on 2026-03-01 at 10:30 we met",
    "costs 1,200.50 or 15% less", "the 1990s and the 21st century", "token 2b0cb261201f091f991b2c1144c292e775ffe40a leaked",
    "key 0cb1a9f7 and 77d0 differ", "pages 100-120 and 7-9", "about 1000000 rows in 12 files", "id 20260301 of batch 17",
    "licensed under version 2.0 since 2004", "from 10 to 20 of 30", "see @home and @work there", "1 2 3 4 5 6 7 8 9",
    "ratio 3:2 or 16:9 wide", "sum 4.0 and 5.5 is 9.5", "in 3d or 4k for 60fps", "build 1.2.3.4567 of 2021", "isbn 978-3-16-148410-0 sold",
    "order 555-12345678 shipped", "range 2000-2010 is 10 years", "room 407 on floor 5", "a | b1 | c2 | d3",
)

#: A longer run of words with digits is decoded in pieces of this many words.
CHAIN_WORDS = 2000

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only begin where a run of digits begins, since later starts fail or end in the same way.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[^0-9]+")
_SIGNS = re.compile(r"[0-9@]")
#: Words with a digit or an at sign; every word is scanned once.
_WORD = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their at signs so that long texts take linear time."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end (exclusive, in characters) of what the patterns find, by kind and start."""
    if not _SIGNS.search(text):
        return []
    spans = [(0, *s) for s in _emails(text)]
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern in ((2, _CARD), (3, _PHONE)):
        for m in pattern.finditer(text):
            if m.end() - m.start() >= 8:
                digits = _DIGITS.sub("", m[0])
                if 16 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 8 <= len(digits) <= 15:
                    spans.append((kind, *m.span()))
    return spans


def plausible(kind: int, text: str) -> bool:
    """Whether text of an unusual form can be of the kind: the checks of the patterns, less their forms."""
    digits = re.sub(r"\D", "", text)
    if kind == 0:
        return bool(re.fullmatch(r"[^@]+@[^@]+", text))
    if kind == 1:
        parts = re.findall(r"\d+", text)
        return len(parts) >= 4 and all(len(p) < 4 and int(p) <= 255 for p in parts[:4])
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 7 <= len(digits) <= 15


def shape_features(word: str) -> list[str]:
    """Shape of a word: digits as 9 and letters as x, each run as one sign with its length in steps."""
    core = word.strip(".,;:!?\"'|")
    digits = sum(c.isdigit() for c in core)
    shape = re.sub(r"[^\W\d_]+", "x", re.sub(r"\d+", "9", core))
    runs = re.findall(r"\d+", core)
    return ["any", f"shape={shape[:12]}", f"digits={min(digits, 17)}", f"runs={'-'.join(str(min(len(r), 5)) for r in runs[:5])}",
            f"first={shape[:1]}", f"at={'@' in core}", f"letters={any(c.isalpha() for c in core)}"]


class ShapeField:
    """A linear-chain conditional random field with weights for features by label and for successive labels."""

    def __init__(self, labelled: tuple[str, ...] = LABELLED, rounds: int = 300, rate: float = 0.5, decay: float = 0.002):
        chains = [c for line in labelled for c in self._chains(line)]
        self.features = {f: i for i, f in enumerate(sorted({f for c in chains for w, _ in c for f in shape_features(w)}))}
        k, steps = len(LABELS), max(map(len, chains))
        x = np.zeros((len(chains), steps, len(self.features)))
        y = np.full((len(chains), steps), -1)
        for n, chain in enumerate(chains):
            for t, (word, label) in enumerate(chain):
                x[n, t, [self.features[f] for f in shape_features(word)]] = 1
                y[n, t] = label
        real = y >= 0
        gold, moves = np.eye(k)[y] * real[..., None], np.zeros((k, k))
        # Chains stand between other words, so they start from and lead to the label "other".
        np.add.at(moves, (np.zeros(len(y), int), y[:, 0]), 1)
        for t in range(1, steps):
            np.add.at(moves, (y[real[:, t], t - 1], y[real[:, t], t]), 1)
        self.emit, self.move = np.zeros((len(self.features), k)), np.zeros((k, k))
        for _ in range(rounds):
            expected, expected_moves = self._expected(x @ self.emit, real)
            self.emit += rate * (np.einsum("ntf,ntk->fk", x, gold - expected) / len(chains) * 5 - decay * self.emit)
            self.move += rate * ((moves - expected_moves) / len(chains) - decay * self.move)

    @staticmethod
    def _chains(line: str) -> Iterator[list[tuple[str, int]]]:
        chain: list[tuple[str, int]] = []
        for part in re.findall(r"\[\w+\|[^\]]+\]|\S+", line):
            kind, _, words = part[1:-1].partition("|") if part.startswith("[") else ("other", "", part)
            for word in words.split():
                if _SIGNS.search(word):
                    chain.append((word, LABELS.index(kind)))
                elif chain:
                    yield chain
                    chain = []
        if chain:
            yield chain

    def _expected(self, scores: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of every word, and expected counts of successive labels (forward-backward)."""
        n, steps, k = scores.shape
        factor, move = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(self.move)
        ahead, back = np.zeros((n, steps, k)), np.ones((n, steps, k))
        ahead[:, 0] = factor[:, 0] * move[0]
        ahead[:, 0] /= ahead[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, steps):
            ahead[:, t] = ahead[:, t - 1] @ move * factor[:, t]
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(steps - 2, -1, -1):
            nxt = (factor[:, t + 1] * back[:, t + 1]) @ move.T
            back[:, t] = np.where(real[:, t + 1, None], nxt / nxt.sum(axis=1, keepdims=True), 1)
        each = ahead * back
        each = each / each.sum(axis=2, keepdims=True) * real[..., None]
        moves = np.zeros((k, k))
        moves[0] += each[:, 0].sum(axis=0)
        for t in range(1, steps):
            pair = ahead[:, t - 1, :, None] * move * (factor[:, t] * back[:, t])[:, None, :]
            moves += (pair / pair.sum(axis=(1, 2), keepdims=True))[real[:, t]].sum(axis=0)
        return each, moves

    def decode(self, chains: list[list[str]]) -> list[np.ndarray]:
        """The best labels of every chain (Viterbi), chains of like length together."""
        out: list[np.ndarray] = [np.empty(0, int)] * len(chains)
        known: dict[str, np.ndarray] = {}
        for chain in chains:
            for word in chain:
                if word not in known:
                    known[word] = self.emit[[self.features[f] for f in shape_features(word) if f in self.features]].sum(axis=0)
        order = sorted(range(len(chains)), key=lambda i: len(chains[i]))
        for start in range(0, len(order), 512):
            part = order[start:start + 512]
            sizes = np.array([len(chains[i]) for i in part])
            best, steps = self.move[0] + np.stack([known[chains[i][0]] for i in part]), []
            for t in range(1, sizes.max()):
                live = sizes > t
                paths = best[live][:, :, None] + self.move
                came = np.tile(np.arange(len(LABELS)), (len(part), 1))
                came[live] = paths.argmax(axis=1)
                best[live] = paths.max(axis=1) + np.stack([known[chains[i][t]] for i, on in zip(part, live) if on])
                steps.append(came)
            label = best.argmax(axis=1)
            labels = [label]
            for came in reversed(steps):
                label = came[np.arange(len(part)), label]
                labels.append(label)
            table = np.stack(labels[::-1], axis=1)
            for row, i in enumerate(part):
                out[i] = table[row, :sizes[row]]
        return out


def _bare(text: str, start: int, end: int) -> tuple[int, int]:
    """The span less the sentence marks around it."""
    while start < end and text[start] in ".,;:!?\"'|":
        start += 1
    while start < end and text[end - 1] in ".,;:!?\"'|":
        end -= 1
    return start, end


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def spans_of(texts: Sequence[str | None], field: ShapeField) -> tuple[list[list[tuple[int, int, int]]], list[list[tuple[int, int, int]]]]:
    """For each text, what the patterns find, and the same with what the field adds."""
    base, chains, places = [], [], []
    for row, text in enumerate(texts):
        base.append(pattern_spans(text) if isinstance(text, str) else [])
        end = None
        for m in _WORD.finditer(text) if isinstance(text, str) else ():
            if end is None or len(chains[-1]) == CHAIN_WORDS or text[end:m.start()].strip("\x20\t\n\x0b\x0c\r"):
                chains.append([])
                places.append((row, []))
            chains[-1].append(m[0])
            places[-1][1].append(m.span())
            end = m.end()
    spans = [list(s) for s in base]
    for (row, words), labels in zip(places, field.decode(chains)):
        text, taken = texts[row], base[row]
        t = 0
        while t < len(words):
            kind, end = int(labels[t]) - 1, t + 1
            # Cards and phone numbers may take several words; if all words in a row make none, each is tried alone.
            while kind > 1 and end < len(words) and labels[end] == labels[t]:
                end += 1
            tried = [(t, end)] + [(i, i + 1) for i in range(t, end) if end > t + 1]
            for first, last in tried if kind >= 0 else ():
                span = _bare(text, words[first][0], words[last - 1][1])
                if span[0] < span[1] and plausible(kind, text[slice(*span)]):
                    if all(b <= span[0] or a >= span[1] for _, a, b in taken):
                        spans[row].append((kind, *span))
                    if last == end and first == t:
                        break
            t = end
    return base, spans


def find_personal_data(docs: DataFrame, field: ShapeField | None = None) -> DataFrame:
    """Personal data of every row: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.

    ``spans`` lists ``kind:start:end`` by kind and start, in characters, end exclusive.
    The counts and ``base_sha256``, a digest of the same list, cover what the patterns
    found; ``spans`` also has what the field added where no pattern matched. Null and empty
    texts hold none. Every row gets its own answer, whatever its id.
    """
    field = field or ShapeField()

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            base, spans = spans_of(batch["text"].tolist(), field)
            counts = np.array([np.bincount([k for k, _, _ in s], minlength=4) for s in base])
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), **{f"n_{k}": counts[:, i] for i, k in enumerate(KINDS)},
                                "base_sha256": [hashlib.sha256(_written(s).encode()).hexdigest() for s in base],
                                "spans": [_written(s) for s in spans]})

    return docs.select("doc_id", "text").mapInPandas(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(documents(spark, data_dir))
