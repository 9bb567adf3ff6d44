"""Column expressions shared by the operators: hex text, 256-bit words and event signatures."""

from vaultline.functions.hexcodec import (
    bare_hex,
    hex_bad,
    normalize_hex,
    topic_address,
    data_word,
)
from vaultline.functions.signatures import (
    DEPOSIT_TOPIC,
    WITHDRAW_TOPIC,
    TRANSFER_TOPIC,
    ZERO_ADDRESS,
)
from vaultline.functions.uint256 import word_to_decimal, word_is_wide, word_to_text

__all__ = [
    "bare_hex",
    "hex_bad",
    "normalize_hex",
    "topic_address",
    "data_word",
    "DEPOSIT_TOPIC",
    "WITHDRAW_TOPIC",
    "TRANSFER_TOPIC",
    "ZERO_ADDRESS",
    "word_to_decimal",
    "word_is_wide",
    "word_to_text",
]
