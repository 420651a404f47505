"""SentencePiece encoding and decoding using a weighted finite-state transducer."""
