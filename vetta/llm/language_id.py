"""Language identification by cross-parsing.

Method: a suffix automaton of labelled text per language accepts exactly the
substrings of that text. A new text is parsed greedily into the longest
phrases each automaton accepts; the language that needs the fewest phrases
per letter wins. A phrase starts anew at the border of a piece of
:data:`~vetta.llm.lanes.PIECE` symbols, for all languages alike.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from vetta.llm.lanes import pieces, steps
from vetta.llm.words import slices, utf8_buffer

UNKNOWN = "und"
MAX_LETTERS = 58
DIGITS = 64


def suffix_automaton(symbols, size):
    """Transitions (state by symbol, -1 where none) of the automaton of all substrings of ``symbols``."""
    moves, links, lengths, last = [[-1] * size], [-1], [0], 0
    for c in symbols:
        state = len(moves)
        moves.append([-1] * size)
        links.append(0)
        lengths.append(lengths[last] + 1)
        p, last = last, state
        while p != -1 and moves[p][c] == -1:
            moves[p][c] = state
            p = links[p]
        if p == -1:
            continue
        q = moves[p][c]
        if lengths[q] == lengths[p] + 1:
            links[state] = q
            continue
        twin = len(moves)
        moves.append(moves[q].copy())
        links.append(links[q])
        lengths.append(lengths[p] + 1)
        while p != -1 and moves[p][c] == q:
            moves[p][c] = twin
            p = links[p]
        links[q] = links[state] = twin
    return np.array(moves, np.int32)


def _parser(moves):
    """Complete the automaton: where no phrase goes on, a new one starts; odd entries count that phrase."""
    root = np.maximum(moves[0], 0)
    table = np.where(moves >= 0, moves * 2, root * 2 + 1).astype(np.int32)
    table[0] = root * 2 + 1
    return table.ravel()


class CrossParser:
    """Automata of all languages over one alphabet, in which 0 is any blank or sign.

    The most frequent letters of the labelled text have a symbol each; every
    other letter is spelled with three digits. So all letters of all scripts
    are told apart, and the automata stay small.
    """

    def __init__(self, samples):
        counts = defaultdict(int)
        for text in samples.values():
            for c in text.lower():
                if c.isalpha():
                    counts[c] += 1
        self.letters = sorted(sorted(counts), key=lambda c: -counts[c])[:MAX_LETTERS]
        self.size = 1 + len(self.letters) + DIGITS
        self.languages = sorted(samples)
        self.codes = self._code_table()
        self.tables = [_parser(suffix_automaton(self.encode(samples[lang])[0].tolist(), self.size)) for lang in self.languages]

    def _code_table(self):
        """Per character: 0 for a sign, the symbol of a frequent letter, or ``self.size`` and the code point of another one in lower case."""
        table = np.zeros(0x110000, np.int32)
        symbols = {c: i for i, c in enumerate(self.letters, 1)}
        for code in range(0x41, 0x110000):
            c = chr(code)
            if c.isalpha():
                c = c.lower() if len(c.lower()) == 1 else c
                table[code] = symbols.get(c, self.size + ord(c))
        return table

    def encode(self, text):
        """Symbols of a text with each run of signs as one symbol, and their positions."""
        codes = self.codes[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
        keep = codes > 0
        keep[1:] |= codes[:-1] > 0
        codes, at = codes[keep], np.flatnonzero(keep)
        sizes = np.where(codes < self.size, 1, 3)
        if len(codes) == sizes.sum():
            return codes, at
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        codes, at = np.repeat(codes, sizes), np.repeat(at, sizes)
        digit = (codes - self.size >> 6 * (2 - place)) % DIGITS
        return np.where(codes < self.size, codes, 1 + len(self.letters) + digit), at

    def phrases(self, symbols, first):
        """Phrases each language needs for each text."""
        starts, ends, text = pieces(first)
        out = np.zeros((len(self.languages), len(first) - 1))
        for k, table in enumerate(self.tables):
            state, count = np.zeros(len(starts), np.int32), np.zeros(len(starts), np.int32)
            for at in steps(starts, ends):
                n = len(at)
                reached = table[state[:n] * self.size + symbols[at]]
                count[:n] += reached & 1
                state[:n] = reached >> 1
            out[k] = np.bincount(text, count, len(first) - 1)
        return out

    def predict(self, texts):
        """Language and score of each text: how many fewer phrases the winner needs than the runner-up, as a share."""
        joined = "\n".join(t or "" for t in texts)
        symbols, at = self.encode(joined)
        bounds = np.cumsum([0, *(len(t or "") + 1 for t in texts)])
        first = np.searchsorted(at, bounds)
        letters = np.diff(np.concatenate(([0], np.cumsum(symbols > 0)))[first])
        needed = self.phrases(symbols, first)
        order = np.sort(needed, axis=0)
        second = order[1] if len(order) > 1 else order[0] * 2
        score = np.where(letters > 0, 1 - order[0] / np.maximum(second, 1), 0.0)
        best = needed.argmin(axis=0)
        return [self.languages[b] if n else UNKNOWN for b, n in zip(best, letters, strict=True)], score


def training_texts(labelled, chars=30_000, longest=8_000):
    """A bounded sample of whole labelled texts: per language, texts in hash order up to ``chars`` characters.

    ``labelled`` has ``lang`` and ``text``. Longer texts than ``longest`` and
    rows without either value are left out. Copies of a text count once per
    language. The hashes are ranked alone, and only the texts of those chosen
    are read.
    """
    rows = labelled.where((F.length("text") <= longest) & F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    rows = rows.select("lang", "text", F.xxhash64("text").alias("key"))
    in_order = Window.partitionBy("lang").orderBy("key")
    # No text is empty, so the first ``chars`` ones always suffice; the rank lets each task drop the others early.
    ranked = rows.select("lang", "key", F.length("text").alias("size")).distinct().withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= chars)
    needed = ranked.withColumn("before", F.sum("size").over(in_order) - F.col("size")).where(F.col("before") < chars)
    chosen = rows.join(F.broadcast(needed.select("lang", "key", "rank")), ["lang", "key"]).distinct()
    kept = defaultdict(list)
    for row in sorted(chosen.collect(), key=lambda r: (r.lang, r.rank, r.text)):
        kept[row.lang].append(row.text)
    return {lang: "\n".join(texts) for lang, texts in kept.items()}


def _predictions(parser):
    def run(batches):
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            languages, scores = [], []
            for part in slices(utf8_buffer(texts)[1]):
                found, score = parser.value.predict(texts[part].to_pylist())
                languages += found
                scores.append(score)
            arrays = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(languages, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())], names=[*batch.schema.names[:-1], "lang_pred", "score"])

    return run


def identify_language(docs, labelled, chars=30_000):
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) in place of ``text``.

    ``labelled`` (``text``, ``lang``) is what the automata learn from, at most
    ``chars`` characters and one text per language; only ``text`` of ``docs``
    is looked at. A text that is null or has no letter is ``und`` with score
    0, and so is every text when nothing is labelled. Ties go to the language
    that sorts first. Existing result columns are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    rest = [c for c in docs.columns if c != "text"]
    samples = training_texts(labelled, chars)
    if not samples:
        return docs.select(*rest, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    parser = docs.sparkSession.sparkContext.broadcast(CrossParser(samples))
    schema = docs.select(*rest).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*rest, "text").mapInArrow(_predictions(parser), schema)
