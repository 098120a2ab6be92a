"""Linear softmax heads: saving, scoring and training them over tables of feature vectors."""
