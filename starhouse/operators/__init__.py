"""Reusable DataFrame operators: relational building blocks, guards, audits,
sessionization, sketches and graph ranking."""
