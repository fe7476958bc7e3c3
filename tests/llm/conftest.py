import json

import pytest

from meterflow.llm import bpe


@pytest.fixture(scope="module")
def spec():
    """A tokenizer file with all bytes and a few merges, made up for the tests."""
    letters = {b: c for c, b in bpe._byte_of_character().items()}
    vocab = [letters[b] for b in range(256)]
    merges = []
    for pair in ["t h", "th e", "i n", "a b", "ab ab", "Ġ the", "a a", "aa aa", "Ġ a", "b a", "Ã ¤", "in ab"]:
        merges.append(pair.split())
        vocab.append("".join(merges[-1]))
    level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    added = {"id": len(vocab), "content": "<|end|>", "single_word": False, "lstrip": False, "rstrip": False, "normalized": False, "special": True}
    model = {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None, "end_of_word_suffix": None, "fuse_unk": False,
             "byte_fallback": False, "ignore_merges": False, "vocab": {t: k for k, t in enumerate([*vocab, "<|end|>"])}, "merges": merges}
    return json.dumps({"version": "1.0", "truncation": None, "padding": None, "added_tokens": [added], "normalizer": None,
                       "pre_tokenizer": level, "post_processor": None, "decoder": level, "model": model})
