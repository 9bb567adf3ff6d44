"""Event signatures of the ERC-4626 and ERC-20 events that the indexer decodes.

Each value is the keccak-256 hash of the event's canonical signature, as it appears in ``topics[0]``
of a log. They are standard constants of the token standards, written here in lower case.
"""

# Deposit(address indexed caller, address indexed owner, uint256 assets, uint256 shares)
DEPOSIT_TOPIC = "0xdcbc1c05240f31ff3ad067ef1ee35ce4997762752e3a095284754544f4c709d7"
# Withdraw(address indexed caller, address indexed receiver, address indexed owner, uint256 assets, uint256 shares)
WITHDRAW_TOPIC = "0xfbde797d201c681b91056529119e0b02407c7bb96a4a2c75c01fc9667232c8db"
# Transfer(address indexed from, address indexed to, uint256 value)
TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"

#: The zero address, sender of mints and receiver of burns, as bare hex.
ZERO_ADDRESS = "0" * 40

#: Name given to a contract whose name lookup has no answer.
UNKNOWN_CONTRACT = "Unknown Contract"
