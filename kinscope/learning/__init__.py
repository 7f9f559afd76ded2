"""Models trained on documents, embeddings and labelled pairs."""
