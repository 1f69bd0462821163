import random
from array import array

import pyarrow as pa
from tokenizers import Tokenizer

from citylens.llm.bpe_trie import decode_documents, encode_batches, encode_documents, encoder_of, vocabulary_path
from tests.llm.rows import SENTENCE, documents, odd_documents

# Made-up texts with special tokens, contractions, scripts without spaces, marks and control characters.
ODD = ["", "  ", "<|endoftext|>x <|startoftext|>", "It's don't we'll I'd", "İstanbul ΑΣ.", "日本語テキスト 한국어 ½²", "🙂🙂👩‍👧", "!!!!" * 50, "12345", "a\0b\x1c \x85",
       "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 10]


def test_ids_and_text_equal_the_library(spark):
    rng = random.Random(1)
    texts = [*ODD, SENTENCE, *["".join(rng.choice("abcdefghinorstuxyz'  éß.0") for _ in range(200)) for _ in range(500)],
             *["".join(chr(c) for c in (rng.randrange(0x110000) for _ in range(20)) if not 0xD800 <= c < 0xE000) for _ in range(500)]]
    library = Tokenizer.from_file(vocabulary_path())
    rows = decode_documents(encode_documents(documents(spark, *texts), vocabulary_path()), vocabulary_path()).collect()
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert list(array("I", r.token_ids)) == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_encodings_do_not_depend_on_the_words_before():
    encoder = encoder_of(vocabulary_path())
    words = ["straw", "strawberry", "strawberries", "st", "strange"]
    together = encoder.encode([" ".join(words)])[0]
    encoder.forget()
    assert together == b"".join(encoder.encode([w])[0] for w in reversed(words[::-1]))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = encode_documents(docs, vocabulary_path()).collect()
    assert len(rows) == docs.count() and {len(r.token_ids) for r in rows if r.doc_id in (2, 3, 4)} == {0}
    assert encode_documents(docs.limit(0), vocabulary_path()).count() == 0


def test_ids_leave_a_large_batch_by_portions():
    texts = [f"{SENTENCE} {i} " * 3000 for i in range(12)] + [None, ""]
    parts = list(encode_batches(vocabulary_path(), iter([pa.array(texts)])))
    assert [len(p) for p in parts] == [3, 3, 3, 5]
    assert [x for p in parts for x in p.to_pylist()] == [encoder_of(vocabulary_path()).encode([t or ""])[0] for t in texts]
