"""The household and labour-force surveys."""
