"""Data processing for the chat assistant: its five query tools, conversations and replies."""
