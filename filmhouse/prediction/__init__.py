"""Movie success prediction: training, evaluation and request scoring."""
