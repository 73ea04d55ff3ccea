"""Training for the filters' small models: sample bounded data in Spark, fit in NumPy, and run inference in Spark."""
