"""Document retrieval: loading, embedding, similarity search and context building."""
