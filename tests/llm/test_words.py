import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quoteloom.llm.arrays import iter_groups, iter_text_blocks
from quoteloom.llm.words import shingle_sets, word_hashes
from tests.llm.corpora import shingles_of, tokenize

TEXTS = st.lists(st.text("aAbbbbé\x00 \n\x1c ", max_size=60), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = word_hashes(pa.array(["skipped", *texts])[1:])
    assert hashes.sizes.tolist() == [len(tokenize(text)) for text in texts]
    words = [word for text in texts for word in tokenize(text)]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


@settings(deadline=None)
@given(st.lists(st.text("ab  ", max_size=40), min_size=2, max_size=2))
def test_shingle_set_sizes_and_overlap_match_reference(texts):
    (hashed_a, hashed_b), (ref_a, ref_b) = shingle_sets(pa.array(texts), 5), map(
        shingles_of, texts
    )
    assert (len(hashed_a), len(hashed_b), len({*hashed_a} & {*hashed_b})) == (
        len(ref_a),
        len(ref_b),
        len(ref_a & ref_b),
    )


def test_texts_are_not_split_across_blocks():
    texts = ["abc", "", "a" * 50, "de", "", "fgh"]
    batch = pa.record_batch({"text": texts})
    blocks = [block["text"].to_pylist() for block in iter_text_blocks([batch], 5)]
    assert sum(blocks, []) == texts and len(blocks) == 3


def test_groups_are_merged_across_batches():
    keys_by_batch = [[1, 1], [], [1, 2, 3], [3], [4]]
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in keys_by_batch
    ]
    groups = [group["key"].to_pylist() for group in iter_groups(batches, "key")]
    assert groups == [[1, 1, 1], [2], [3, 3], [4]]
