"""The whole pipeline on a small made-up corpus with copies, a shared passage and junk."""

import os
import random

import corpus_pipeline
from tokenizers import Tokenizer

from innkeep.session import scratch_path


def test_documents_become_packed_sequences(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklm", k=rng.randint(2, 8))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choice(words) + ("." if rng.random() < 0.1 else "") for _ in range(n))
    texts = [prose(rng.randint(40, 300)) for _ in range(60)]
    texts += [texts[0], texts[1] + " more", None, "", f"{prose(50)} {texts[2]}"]
    docs = [(i, t, "en", "web" if i % 3 else "books", len(t or "")) for i, t in enumerate(texts)]
    folder = scratch_path(spark, "corpus")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    pieces, filled = {}, {}
    for r in corpus_pipeline.run(spark, folder).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {60, 62, 63}.isdisjoint(pieces) and len(pieces) > 20
    for parts in (*pieces.values(), *filled.values()):
        ends = [0, *(start + length for start, length in sorted(parts))]
        assert [start for start, _ in sorted(parts)] == ends[:-1]
    assert max(sum(length for _, length in parts) for parts in filled.values()) <= 2048
    # Texts that no stage cuts keep all their tokens and the one that ends a document.
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    size = {doc: len(tokenizer.encode(texts[doc], add_special_tokens=False).ids) + 1 for doc in pieces}
    assert sum(sum(length for _, length in parts) == size[doc] for doc, parts in pieces.items()) > 15
