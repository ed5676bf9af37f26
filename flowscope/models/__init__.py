"""MLlib training, scoring, evaluation and exploration of flow features."""
