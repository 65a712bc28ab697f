-- after question_texts
SELECT question_id, rag5 AS context, 'Berdasarkan data terkini:' || chr(10) || substr(rag5, 1, 300) || '...' AS answer FROM qt
