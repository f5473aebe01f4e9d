"""Token counts of whole texts as a SentencePiece model gives them.

Method: batches of texts pass through Arrow, and only lengths come back. A
batch is worked off in slices of bounded bytes. Texts are split at safe
boundaries: a single blank between other characters, where no piece of the
vocabulary can reach across, so the counts of the parts add up to the count
of the whole. Each distinct part of a slice is encoded once, and its count
stays in a memo of bounded size for the slices that follow.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from vetta.llm.words import split_words

MEMO_PARTS = 2_000_000
_BLANK = "▁"
_NOT_SPACE = np.ones(256, bool)
_NOT_SPACE[0x20] = False
_encoders = {}


class TokenCounter:
    """Counts tokens of text parts; known parts are looked up by a 64-bit hash."""

    def __init__(self, model):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size()))
        self.splits = all(_BLANK not in piece.lstrip(_BLANK) for piece in pieces) and self._keeps_blanks()
        self.known, self.lengths = np.empty(0, np.uint64), np.empty(0, np.int32)

    def _keeps_blanks(self):
        """Whether the model leaves blanks as they are and puts one before the text."""
        return "".join(self.encoder.encode("a  b", out_type=str)) == f"{_BLANK}a{_BLANK * 2}b"

    def _encoded(self, parts):
        return np.array([len(x) for x in self.encoder.encode(parts, num_threads=1)], np.int32)

    def _parts(self, words):
        """Tokens of each part of a slice."""
        hashes, at, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        spot = np.searchsorted(self.known, hashes)
        new = spot == len(self.known)
        new[~new] = self.known[spot[~new]] != hashes[~new]
        lengths = np.empty(len(hashes), np.int32)
        lengths[~new] = self.lengths[spot[~new]]
        if new.any():
            text = words.data.tobytes()
            spans = zip(words.starts[at[new]].tolist(), words.ends[at[new]].tolist(), strict=True)
            lengths[new] = self._encoded([text[a:b].decode() for a, b in spans])
            if len(self.known) + new.sum() > MEMO_PARTS:
                self.known, self.lengths = hashes, lengths
            else:
                self.known = np.insert(self.known, spot[new], hashes[new])
                self.lengths = np.insert(self.lengths, spot[new], lengths[new])
        return lengths[inverse]

    def count(self, texts):
        """Tokens of each text of an Arrow string array."""
        blanks = pc.match_substring(texts.fill_null(""), _BLANK).to_numpy(zero_copy_only=False)
        out = []
        for words in split_words(texts, _NOT_SPACE):
            spaces = np.diff(np.concatenate(([0], np.cumsum(words.data == 0x20)))[words.offsets])
            total = np.diff(np.concatenate(([0], np.cumsum(self._parts(words), dtype=np.int64)))[words.first]) if self.splits and len(words.starts) else np.zeros(len(spaces), np.int64)
            whole = (blanks[words.rows] | (words.counts != spaces + 1) | (not self.splits)) & (np.diff(words.offsets) > 0)
            if whole.any():
                total[whole] = self._encoded(texts[words.rows].filter(pa.array(whole)).to_pylist())
            out.append(total)
        return np.concatenate(out) if out else np.empty(0, np.int64)


def _counts(column, model):
    def run(batches):
        key = hash(model.value)
        if key not in _encoders:
            _encoders[key] = TokenCounter(model.value)
        for batch in batches:
            kept = [i for i in range(batch.num_columns) if i != column]
            arrays = [batch.column(i) for i in kept] + [pa.array(_encoders[key].count(batch.column(column)), pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=[*(batch.schema.names[i] for i in kept), "n_tokens"])

    return run


def count_tokens(docs, model, column="text"):
    """``docs`` with ``n_tokens`` in place of its text column.

    ``model`` holds the bytes of a SentencePiece model file; they are sent to
    every executor once. No begin, end or other special token is added, and
    special strings inside a text are ordinary text. A null or empty text has
    no tokens. An existing ``n_tokens`` column is replaced.
    """
    docs = docs.drop("n_tokens") if column != "n_tokens" else docs
    schema = docs.drop(column).schema.add("n_tokens", "long")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(_counts(docs.columns.index(column), shared), schema)
