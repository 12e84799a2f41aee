{{detected_changes}}
