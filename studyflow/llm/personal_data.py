"""Personal data: boosted trees decide which candidate spans to redact.

Strict formats (e-mail and IP addresses, card and phone numbers) are always found. Generators of high
recall propose further spans: long numbers that fail the card check, phone numbers without a country
code, spelled-out addresses and secrets. Gradient-boosted trees judge each by its format and context,
and a threshold, calibrated for precision on examples that the trees have not seen, selects.
"""

from __future__ import annotations

import hashlib
import random
import re
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.llm.common import columns, map_texts, read

KINDS = ("email", "ip", "card", "phone", "secret")
Span = tuple[str, int, int]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Matches begin where a run of digits does, so that long runs are read once.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
NUMBER = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Addresses from left to right; each text is read once, however long its words are."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        end = domain.end() if domain else at + 1
        if domain:
            yield "email", start, end
        at = text.find("@", end)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> list[Span]:
    """Spans of strict formats, by kind and place; matches that fail their kind's check are dropped."""
    found = list(emails(text))
    if re.search("[0-9]", text):
        found += [("ip", *m.span()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        found += [("card", *m.span()) for m in NUMBER.finditer(text)
                  if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        if "+" in text:
            found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


GENERATORS = (
    ("card", re.compile(r"(?<![\w.+-])[0-9](?:[\x20-]?[0-9]){12,18}(?![\x20-]?[0-9]|\w)")),
    ("phone", re.compile(r"(?<![\w.+])(?:\+[0-9]{1,3}[\x20.-]?)?\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{3,5}(?![\w-])")),
    ("email", re.compile(r"\b[A-Za-z0-9._-]{1,64}\s?[\[(]?\s?(?:at|AT|@)\s?[\])]?\s?[A-Za-z0-9-]{1,64}"
                         r"\s?[\[(]?\s?(?:dot|DOT)\s?[\])]?\s?[A-Za-z]{2,10}\b")),
    ("secret", re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}(?![A-Za-z0-9+/_-])")),
)
UNUSUAL = re.compile(r"[0-9]|[a-z][A-Z]|[A-Z]{2}[a-z]")
CUES = re.compile(r"token|key|secret|passw|pwd|credential|bearer|auth", re.I)
CALLS = re.compile(r"tel|phone|call|mobile|fax|dial", re.I)
PAYS = re.compile(r"card|visa|account|credit|iban|pay", re.I)


def candidates(text: str) -> Iterator[Span]:
    """Spans that may be personal data, overlaps included."""
    needed = {"email": re.search(r"\b(dot|DOT)\b", text), "secret": True}
    has_digit = re.search("[0-9]", text)
    for kind, pattern in GENERATORS:
        if needed.get(kind, has_digit):
            for m in pattern.finditer(text):
                # Letters alone are a word, unless their case changes within or something announces a secret.
                if kind != "secret" or UNUSUAL.search(m[0]) or CUES.search(text, max(0, m.start() - 24), m.start()):
                    yield kind, *m.span()


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate."""
    kind, start, end = span
    value, before, after = text[start:end], text[max(0, start - 24):start], text[end:end + 2]
    digits = sum(c.isdigit() for c in value)
    switches = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:]))
    cases = sum(a.islower() and b.isupper() for a, b in zip(value, value[1:]))
    vowels = sum(c in "aeiouyAEIOUY" for c in value)
    return [KINDS.index(kind), end - start, digits, digits / (end - start), switches / (end - start), cases / (end - start), vowels / (end - start),
            len(set(value)) / (end - start), sum(c in " -.()" for c in value), "/" in value, value.isupper(),
            all(c in "0123456789abcdefABCDEF" for c in value), sum(c in "([@])" for c in value),
            before.rstrip()[-1:] in ("=", ":", '"', "'"), bool(CUES.search(before)), bool(CALLS.search(before)),
            bool(PAYS.search(before)), before[-1:] in "([#/$€", after[:1] in ("%", "€", "/", "]")]


# Training examples, made from formats.

def _examples(seed: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of ``count`` made-up sentences that hold one value, personal or harmless."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdefghilmnoprstuv") for _ in range(r.randint(2, 9)))
    number = lambda n: "".join(r.choice("0123456789") for _ in range(n))
    mixed = lambda n, letters="0123456789abcdef": "".join(r.choice(letters) for _ in range(n))
    syllables = lambda n: "".join(r.choice("bcdfghklmnprstvw") + r.choice("aeiou") + r.choice(("", "n", "r", "s"))
                                  for _ in range(n))
    everything = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    personal = (
        lambda: ("", number(r.randint(13, 19))),
        lambda: ("card ", r.choice(" -").join(number(4) for _ in range(4))),
        lambda: (r.choice(("call ", "tel. ", "phone: ", "mobile ")), f"({number(3)}) {number(3)}-{number(4)}"),
        lambda: ("", f"+{r.randint(1, 99)} ({number(3)}) {number(3)}-{number(4)}"),
        lambda: ("", f"{r.choice(('(%s)', '%s')) % number(3)}{r.choice(' -')}{number(3)}-{number(4)}"),
        lambda: ("", f"{word()} {r.choice(('at', '(at)', '[at]'))} {word()} {r.choice(('dot', '(dot)', '[dot]'))} com"),
        lambda: (r.choice(('token = "', "api_key: ", "secret=", "password: ")), mixed(r.randint(16, 64))),
        lambda: (r.choice(("", "key ", "bearer ")), mixed(r.randint(24, 64), everything)),
        lambda: ("", mixed(r.choice((32, 40, 64)))),
        lambda: ("", "AK" + mixed(r.randint(14, 30), everything[:26] + everything[-10:])),
        lambda: (r.choice(("", "key ", 'token = "')), mixed(int(2 ** r.uniform(6, 12)), everything + "+/")),
        lambda: (r.choice(("password: ", "passwd=", 'secret = "', "token: ", "key=")),
                 mixed(r.randint(16, 40), everything[:r.choice((26, 52))] if r.random() < 0.7 else everything[26:52])),
        lambda: (r.choice(("", "key ")), mixed(r.randint(20, 64), everything[:52])),
    )
    harmless = (
        lambda: ("", f"{r.randint(1800, 2030)}-{r.randint(1800, 2030)}"),
        lambda: (r.choice(("", "isbn ")), f"{number(2)} {number(3)} {number(3)}"),
        lambda: (r.choice(("$", "€", "#", "no. ")), number(r.randint(8, 11))),
        lambda: ("", "-".join(word() for _ in range(r.randint(3, 7))) + str(r.randint(1, 2030))),
        lambda: ("", "/".join(word() for _ in range(r.randint(3, 7))) + f"/{r.randint(1, 99)}"),
        lambda: ("", "_".join(word() for _ in range(r.randint(3, 6))) + f"_{r.randint(1, 9)}"),
        lambda: ("", " ".join(str(r.randint(1, 999)) for _ in range(r.randint(5, 9)))),
        lambda: ("", r.choice("-_/").join(word() for _ in range(int(2 ** r.uniform(3, 9)))) + str(r.randint(1, 2030))),
        lambda: ("", f"{word()} at the dot com"),
        lambda: ("", word() + word() + word() + number(r.randint(1, 4))),
        lambda: (r.choice(("the key ", "password: ", "author ", "tokens, ")), syllables(r.randint(6, 12))),
        lambda: (r.choice(("", "key ", "secret ")), r.choice("-_/").join(syllables(r.randint(2, 5)) for _ in range(r.randint(3, 7)))),
        lambda: (r.choice(("", "key ")), "".join(syllables(r.randint(1, 4)).title() for _ in range(r.randint(3, 8)))),
    )
    x, y = [], []
    while len(y) < count:
        label = r.random() < 0.5
        cue, value = r.choice(personal if label else harmless)()
        lead = " ".join(word() for _ in range(3)) + " " + cue
        text = f"{lead}{value}{r.choice((' ', '.', ', ', chr(34)))} {word()}"
        for span in candidates(text):
            if span[1] < len(lead) + len(value) and span[2] > len(lead):
                x.append(features(text, span))
                y.append(label)
    return np.array(x, dtype=float), np.array(y, dtype=float)


@dataclass(frozen=True)
class Trees:
    """Boosted trees of depth two. Each is (feature, value) of the root and of both children, and four leaves."""

    bias: float
    trees: list[tuple]

    def margin(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.bias)
        for (f, v), (f0, v0), (f1, v1), leaves in self.trees:
            right = x[:, f] > v
            lower = np.where(right, x[:, f1] > v1, x[:, f0] > v0)
            out += np.asarray(leaves)[2 * right + lower]
        return out


def _split(x: np.ndarray, gradient: np.ndarray, rows: np.ndarray) -> tuple[int, float]:
    """The feature and value whose halves differ most in gradient."""
    best = (-1.0, 0, np.inf)
    if rows.any():
        g = gradient[rows]
        for f in range(x.shape[1]):
            column = x[rows, f]
            for value in np.unique(np.quantile(column, np.linspace(0, 1, 17)))[:-1]:
                right = column > value
                n = right.sum()
                gain = g[right].sum() ** 2 / (n + 1) + g[~right].sum() ** 2 / (len(g) - n + 1)
                best = max(best, (gain, f, float(value)))
    return best[1:]


def boost(x: np.ndarray, y: np.ndarray, rounds: int = 40, rate: float = 0.3) -> Trees:
    """Gradient boosting for the logistic loss."""
    bias = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
    margin, trees = np.full(len(y), bias), []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-margin))
        root = _split(x, y - p, np.ones(len(y), dtype=bool))
        right = x[:, root[0]] > root[1]
        low, high = _split(x, y - p, ~right), _split(x, y - p, right)
        leaf = 2 * right + np.where(right, x[:, high[0]] > high[1], x[:, low[0]] > low[1])
        leaves = [rate * (y - p)[leaf == k].sum() / ((p * (1 - p))[leaf == k].sum() + 1.0) for k in range(4)]
        trees.append((root, low, high, tuple(map(float, leaves))))
        margin += np.asarray(leaves)[leaf]
    return Trees(bias, trees)


@lru_cache(maxsize=4)
def fit(examples: int = 3_000, precision: float = 0.99, seed: int = 7) -> tuple[Trees, dict[str, float]]:
    """Trees, and the lowest margin per kind at which ``precision`` of fresh examples are personal."""
    trees = boost(*_examples(seed, examples))
    x, y = _examples(seed + 1, examples)
    margin, least = trees.margin(x), {}
    for i, kind in enumerate(KINDS):
        own = np.flatnonzero(x[:, 0] == i)
        order = own[np.argsort(-margin[own])]
        right = np.cumsum(y[order]) / np.arange(1, len(order) + 1)
        # Equal margins are selected together.
        last = np.append(np.diff(margin[order]) != 0, True)[:len(order)]
        good = np.flatnonzero((right >= precision) & last)
        least[kind] = float(margin[order[good[-1]]]) if len(good) else np.inf
    return trees, least


def all_spans(text: str, trees: Trees, least: dict[str, float]) -> tuple[list[Span], list[Span]]:
    """The strict spans, and all: those and the selected candidates that cut none chosen before."""
    strict = strict_spans(text)
    proposed = list(candidates(text))
    if not proposed:
        return strict, strict
    margins = trees.margin(np.array([features(text, s) for s in proposed], dtype=float))
    chosen = list(strict)
    extents = {s[1:] for s in strict}
    starts, ends = sorted(s[1] for s in strict), sorted(s[2] for s in strict)
    for margin, span in sorted(zip(margins, proposed), key=lambda c: (-c[0], c[1])):
        kind, start, end = span
        if margin < least[kind]:
            continue
        # Spans chosen before have to lie outside this one or within it.
        if span[1:] in extents:
            continue
        met = bisect_left(starts, end) - bisect_right(ends, start)
        if met == bisect_left(starts, end) - bisect_left(starts, start) \
                and met == bisect_right(ends, end) - bisect_right(ends, start):
            chosen.append(span)
            extents.add(span[1:])
            insort(starts, start)
            insort(ends, end)
    return strict, sorted(chosen, key=lambda s: (KINDS.index(s[0]), s[1]))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def _find(with_text: bool):
    model = fit()

    def run(texts: Iterator[list[str]]) -> Iterator[list[tuple]]:
        for batch in texts:
            rows = []
            for text in batch:
                strict, spans = all_spans(text, *model)
                kinds = [s[0] for s in strict]
                rows.append((*map(kinds.count, KINDS[:4]), hashlib.sha256(listed(strict).encode()).hexdigest(),
                             listed(spans), redact(text, spans) if with_text else None))
            yield rows
    return run


def personal_data(docs: DataFrame, text: str = "text", with_text: bool = True) -> DataFrame:
    """Personal data of every whole text, beside the input's columns in ``row``.

    n_email, n_ip, n_card and n_phone count strict matches, base_sha256 is the digest of their list,
    ``spans`` lists all spans as ``kind:start:end`` in code points, and ``redacted`` is the text without
    them. Null and empty texts have none."""
    return map_texts(docs, text, _find(with_text), columns(
        n_email="long", n_ip="long", n_card="long", n_phone="long", base_sha256="string", spans="string",
        redacted="string"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Find personal data in every document."""
    return personal_data(read(spark, root, "documents").select("doc_id", "text"), with_text=False).select(
        "row.doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")


def redacted_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; null texts stay null, ``n_chars`` follows the text."""
    text = F.when(F.col("row.text").isNotNull(), F.col("redacted"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return personal_data(docs).select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
