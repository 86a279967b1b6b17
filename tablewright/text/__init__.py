"""Text mining: tokenisation, TF-IDF, document similarity, word vectors and classification."""
