import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from accessflow.llm.token_pieces import added_tokens, token_pieces


def test_ids_equal_the_tokenizers_own(spark):
    dice = random.Random(8)
    parts = ["a", "Word", " ", "  ", "\n", "<|endoftext|>", "<|endoftext", "|>", " x", "é", "中", "'s", "12", "!", "\t", " the"]
    texts = ["".join(dice.choice(parts) for _ in range(dice.randint(0, 40))) for _ in range(1500)]
    texts += [None, "", "<|endoftext|>", "long text " * 3000]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    tokenizer = Tokenizer.from_file(f"{path}.json")
    pieces = {}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in token_pieces(docs, f"{path}.tiktoken", with_ids=True, added=added_tokens(f"{path}.json")).collect():
        assert r.ids_crc32 == zlib.crc32(r.ids) and r.length == len(r.ids) // 4 <= 2048
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, bytes(r.ids)))
    for i, text in enumerate(texts):
        found = b"".join(ids for _, _, ids in sorted(pieces[i]))
        assert np.frombuffer(found, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
