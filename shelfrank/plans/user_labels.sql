-- One row per (notes row, label row) pair of the same note.
SELECT n.user_id, l.label FROM notes n JOIN note_labels l USING (note_id)
