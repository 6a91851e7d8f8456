import os
import random

from sentencepiece import SentencePieceProcessor

from accessflow.llm.token_counts import count_tokens


def test_counts_equal_those_of_whole_texts(spark):
    dice = random.Random(5)
    # Pieces around which a text might be split wrongly: runs of spaces, the space's mark, special strings.
    parts = ["a", "word", " ", " ", "  ", "\n", "\t", "▁", "á", "Á", "<s>", "中", " ", "\x00", "x ", "🙂", "."]
    texts = ["".join(dice.choice(parts) for _ in range(dice.randint(0, 30))) for _ in range(2000)]
    texts += [None, "", " ", "many words " * 40_000, "x" * 50_000, "same", "same"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    rows = [(i, t, 7) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in count_tokens(
        spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), path).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        size = len(model.encode(text or ""))
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (
            len((text or "").encode()), size, size > 4096)


def test_an_empty_table_gives_no_counts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
