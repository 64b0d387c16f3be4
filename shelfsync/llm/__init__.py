"""Operators that prepare documents, pages and chats as training data."""
