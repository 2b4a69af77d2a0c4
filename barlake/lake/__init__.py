"""Storage for bars and the ticker dimension, and the jobs that load and maintain them."""
