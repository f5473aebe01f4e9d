"""Scoring texts with a probabilistic suffix tree learned from a corpus.

Method: a text is its words, A-Z as a-z, each with one blank after it, and an
end mark. The tree's symbols are these bytes. Its contexts are the symbols
before them, up to ``DEPTH``, whichever words they belong to; before a text
stand zeros. A context is retained when its next-symbol distribution diverges
from that of its own longest suffix by more than its parameters cost (the
log-likelihood gain exceeds half a log of its count per symbol). Each
distribution is smoothed with its suffix's, and each symbol is scored in the
state of its longest retained context. So the probabilities of all texts add
up to 1, unseen words included.

The tree is a table with a row per context and next symbol, built by joining
each length of context to the next shorter one. It grows with the corpus. No
join or window of it has a hot key: a context has at most 256 next symbols and
256 extensions. The texts are dealt into groups of bounded size. Each group
lists the symbol runs and words that it holds once, however often they occur,
gets their values by a join and adds them up along its texts.

The baseline is word frequency with one added to every count. It gives each
unseen word the same share, however many there are, so its values add up to
more than 1 and can be above the tree's.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from vetta.llm.steps import stored, text_bytes
from vetta.llm.words import NOT_BLANK, split_words

DEPTH = 5
LEAST_COUNT = 4
GROUP_BYTES = 12 << 20
#: Tables of counts that a group holds before they are added up.
MERGED = 8
END_WORD, END = 1, 0x0A
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def _runs(words):
    """Each symbol of each text with the ``DEPTH`` ones before it, packed into a long with the newest lowest; the first and the number of each text's symbols."""
    letters = _LOWER.take(words.data[NOT_BLANK.take(words.data)])
    sizes = words.ends - words.starts
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    # Before a word stand a blank per earlier word, an end per earlier text and the zeros of each text so far.
    shift = np.arange(len(sizes)) + text * (DEPTH + 1) + DEPTH
    stream = np.zeros(len(letters) + len(sizes) + len(words.counts) * (DEPTH + 1), np.uint8)
    stream[np.arange(len(letters)) + np.repeat(shift, sizes)] = letters
    blanks = np.cumsum(sizes) + shift
    stream[blanks] = 0x20
    symbols = np.bincount(text, sizes + 1, len(words.counts)).astype(np.int64) + 1
    ends = np.cumsum(symbols + DEPTH) - 1
    stream[ends] = END
    run = np.zeros(len(stream), np.int64)
    for k in range(DEPTH + 1):
        run[k:] |= stream[: len(stream) - k].astype(np.int64) << (8 * k)
    own = np.ones(len(stream), bool)
    for k in range(DEPTH):
        own[ends - symbols - k] = False
    return run[own], np.cumsum(symbols) - symbols, symbols


def _counted(codes, learned):
    """The distinct codes of training texts with their counts, then those of the other texts with 0."""
    found = []
    for part, weight in ((codes[learned], 1), (codes[~learned], 0)):
        part.sort()
        first = np.flatnonzero(np.diff(part, prepend=~part[:1]))
        found.append(pa.table({"code": part[first], "n": np.diff(first, append=len(part)) * weight}))
    return found


def _added(tables):
    """One row per code."""
    return pa.concat_tables(tables).group_by("code", use_threads=False).aggregate([("n", "sum")]).rename_columns(["code", "n"])


def _contents(table):
    """The distinct runs and words of a group of texts, and how often they occur in its training texts."""
    group, learn = table.column("group")[0], table.column("learn").to_numpy()
    runs, known = [], [pa.table({"code": [END_WORD], "n": [int(learn.sum())]})]
    for words in split_words(table.column("text"), lower=True):
        run, _, symbols = _runs(words)
        runs += _counted(run, np.repeat(learn[words.rows], symbols))
        known += _counted(words.hashes.view(np.int64), np.repeat(learn[words.rows], words.counts))
        if len(runs) > MERGED:
            runs, known = [_added(runs)], [_added(known)]
    parts = []
    # In order, codes take less room on disk.
    for is_word, part in ((False, _added(runs).sort_by("code")), (True, _added(known).sort_by("code"))):
        parts.append(pa.table({"group": pa.repeat(group, len(part)), "is_word": pa.repeat(is_word, len(part)), "code": part["code"], "n": part["n"]}))
    return pa.concat_tables(parts)


def suffix_tree(runs):
    """The probability ``p`` of the last symbol of each ``run`` in the state of its longest retained context.

    ``runs`` holds the count ``n`` of each run in the training texts; it may be 0.
    """
    levels = [runs]
    for k in range(DEPTH, 0, -1):
        levels.append(levels[-1].groupBy(F.col("run").bitwiseAND((1 << 8 * k) - 1).alias("run")).agg(F.sum("n").alias("n")))
    n, above, m, kinds = F.col("n"), F.col("above"), F.col("m"), F.col("kinds")
    context = Window.partitionBy(F.shiftrightunsigned("run", 8))
    tree = levels.pop().select("run", ((n + 1) / (F.sum("n").over(context) + 256)).alias("p"))
    for k in range(1, DEPTH + 1):
        shorter = tree.select(F.col("run").alias("suffix"), F.col("p").alias("above"))
        rows = levels.pop().withColumn("suffix", F.col("run").bitwiseAND((1 << 8 * k) - 1)).join(shorter, "suffix")
        fit = F.when(n > 0, n * F.ln(n / above)).otherwise(0.0)
        rows = rows.select("run", "n", "above", F.sum("n").over(context).alias("m"), F.sum((n > 0).cast("long")).over(context).alias("kinds"), F.sum(fit).over(context).alias("fit"))
        retained = (m >= LEAST_COUNT) & (F.col("fit") - m * F.ln(m) > kinds * F.ln(m) / 2)
        tree = rows.select("run", F.when(retained, (n + kinds * above) / (m + kinds)).otherwise(above).alias("p"))
    return tree


def _scored(texts, values):
    """Add up the values of the runs and words of each text."""
    is_word, code, value = (values[name].to_numpy() for name in ("is_word", "code", "value"))
    (known, logs), (runs, chances) = ((pd.Index(code[side]), value[side]) for side in (is_word, ~is_word))
    end = logs[known.get_loc(END_WORD)]
    found = []
    for words in split_words(texts["text"], lower=True):
        run, starts, _ = _runs(words)
        text = np.repeat(np.arange(len(words.counts)), words.counts)
        log = logs[known.get_indexer(words.hashes.view(np.int64))]
        n_known, log = (np.bincount(text, x, len(words.counts)) + y for x, y in ((log > 0, end > 0), (log, end)))
        score = np.add.reduceat(chances[runs.get_indexer(run)], starts)
        found.append((words.counts + 1, n_known.astype(np.int64), log, score))
    columns = [np.concatenate(column) for column in zip(*found, strict=True)]
    return pa.table([texts["doc_id"], *columns], names=["doc_id", "n_tokens", "n_known", "logs", "score"])


def score_texts(docs, learn):
    """Log10 probabilities of every text: ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.

    The tree and the word counts come from the rows for which the boolean
    column ``learn`` holds. Tokens are blank separated words, A-Z as a-z, and
    one end per text; ``n_known`` of them occur in the training texts. A null
    or empty text is its end alone. Repeated rows and ids are scored one by
    one. Without training rows every symbol has probability 1/256.
    """
    groups = int(1 + text_bytes(docs) // GROUP_BYTES)
    group = F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).cast("int").alias("group")
    texts = docs.select(group, F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"), "text").repartitionById(groups, "group")
    contents = texts.select("group", "learn", "text").groupBy("group").applyInArrow(_contents, "group int, is_word boolean, code long, n long")
    contents = stored(contents, "contents")
    counts = stored(contents.groupBy("is_word", "code").agg(F.sum("n").alias("n")), "counts")
    words = counts.where("is_word")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") > 0).alias("v")).first()
    tree = suffix_tree(counts.where(~F.col("is_word")).select(F.col("code").alias("run"), "n"))
    values = tree.select(F.lit(False).alias("is_word"), F.col("run").alias("code"), F.log10("p").alias("value"))
    values = stored(values.unionByName(words.select("is_word", "code", F.log10(F.col("n") + 1).alias("value"))), "values")
    needed = stored(contents.select("group", "is_word", "code").join(values, ["is_word", "code"]).select("group", "is_word", "code", "value"), "needed")
    pairs = texts.select("group", "doc_id", "text").groupBy("group").cogroup(needed.repartitionById(groups, "group").groupBy("group"))
    whole = pairs.applyInArrow(_scored, "doc_id long, n_tokens long, n_known long, logs double, score double")
    base = F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(size.n + size.v + 1)))
    return whole.select("doc_id", "n_tokens", "n_known", F.lit(size.n).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
