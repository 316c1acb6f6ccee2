import pytest
import sentencepiece
import tokenizers

from ledgercast.llm.tables import BYTE_LEVEL_FILE, SENTENCE_PIECE_FILE, tokenizer_path


@pytest.fixture(scope="session")
def byte_level_ids():
    """Return a function that encodes text to reference token ids with the ``tokenizers`` library."""
    tokenizer = tokenizers.Tokenizer.from_file(str(tokenizer_path(BYTE_LEVEL_FILE)))

    def encode(text, special_tokens=False):
        tokenizer.encode_special_tokens = not special_tokens
        return tokenizer.encode(text or "", add_special_tokens=False).ids

    return encode


@pytest.fixture(scope="session")
def sentence_pieces():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_path(SENTENCE_PIECE_FILE))
    )
