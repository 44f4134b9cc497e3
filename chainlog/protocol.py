"""Chain constants and signatures of the supported event types."""

ZERO_ADDRESS = "0x" + "0" * 40

# One block is produced every twelve seconds.
BLOCKS_PER_HOUR = 300
BLOCKS_PER_DAY = 7200

# A log's topics are the event signature and up to three indexed parameters.
MAX_TOPICS = 4

# Event signature hashes, stored as the first topic (topic0) of a log.
TRANSFER = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
APPROVAL = "0x8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925"
MOVED_ONE = "0x070ebb299408acc53ef1f52920edf6946c38edb1467bcbaa9849a336bb586270"
MOVED_MANY = "0x9133ded017fec6491914eeeca4015d958a3b8df2f2dbb1ee58994e4bf3902d41"
SWAPPED = "0xe29455bec03cbb0113bb98108f3a4f767017decd629f5fb1d37b9e2168559a59"
RESERVES = "0x1a155ce35557fc6443937e9a0d2793cfaf2f8c7ae16de025cfc0d808bfe08593"
STAKED = "0x1449c6dd7851abc30abf37f57715f492010519147cc2652fbc38202c18a6ee90"
UNSTAKED = "0x7fc4727e062e336010f2c282598ef5f14facb3de68cf8195c2f23e1454b2b74e"
