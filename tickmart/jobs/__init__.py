"""Batch jobs that write data. Each can be interrupted at any point and safely rerun."""
