"""Column expressions shared by the dimension, fact and report builders."""
