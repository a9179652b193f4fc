"""Models trained on warehouse data. Feature engineering, training and scoring all run on Spark."""
