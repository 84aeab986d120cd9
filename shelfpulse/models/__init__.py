"""Review models: trained and custom scorers, topic models and word vectors."""
