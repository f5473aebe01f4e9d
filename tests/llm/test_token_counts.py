import os
import random

import sentencepiece

from vetta.llm.token_counts import TokenCounter, count_tokens


def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_equals_whole_text_encoding(spark, table):
    rng = random.Random(4)
    texts = [None, "", " ", "  ", "a ", " a", "a  b ", "a▁ b", "▁", "x\n\n y", "<s> </s>", "éü \U0001f600  ok", "no" * 5000]
    texts += ["".join(rng.choice("ab  \n\t.▁ß") for _ in range(rng.randrange(30))) for _ in range(300)]
    texts += [r.text for r in table("documents").limit(150).collect()]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model())
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, model()).collect()}
    assert got == {i: len(encoder.encode(t or "")) for i, t in enumerate(texts)}


def test_splits_texts_with_this_model():
    assert TokenCounter(model()).splits
